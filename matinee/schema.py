"""Column names of the movies and ratings sources after header normalisation."""

MONEY_COLUMNS = (
    "production_budget",
    "us_box_office",
    "global_box_office",
    "opening_day_sales",
    "first_week_us_sales",
)

# Maximum value of each review score; every scale starts at 0.
SCORE_SCALES = {"imdb_rating": 10, "rotten_tomatoes_score": 100}
RATING_SCALE = 10

NUMERIC_COLUMNS = ("release_year", *MONEY_COLUMNS, *SCORE_SCALES)

FILM_COLUMNS = (
    "title",
    "genre",
    "director",
    "release_year",
    "release_date",
    *MONEY_COLUMNS,
    *SCORE_SCALES,
    "synopsis",
)
RATING_COLUMNS = ("title", "rating", "year", "votes")

# These columns must be populated in every row and present in every file header.
REQUIRED_FILM_COLUMNS = ("title", "genre")
REQUIRED_RATING_COLUMNS = ("title",)

# Neither source has an id, so later exports identify a film by this natural key.
FILM_KEY = ("title", "release_year")

# Column groups used by reports: film identity, return on budget, opening sales and director score.
NAME_COLUMNS = ("title", "genre", "release_year")
RETURN_COLUMNS = ("production_budget", "global_box_office")
OPENING_COLUMNS = ("opening_day_sales", "us_box_office")
CREDIT_COLUMNS = ("director", "global_box_office")
