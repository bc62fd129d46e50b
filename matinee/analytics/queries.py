"""Jobs that run the analytics reports on a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from matinee.analytics import (
    clipping,
    comparables,
    directors,
    estimates,
    market,
    openings,
    overview,
    returns,
    seasons,
)
from matinee.plans.lake import Lake
from matinee.schema import (
    CREDIT_COLUMNS,
    MONEY_COLUMNS,
    NAME_COLUMNS,
    OPENING_COLUMNS,
    RETURN_COLUMNS,
    SCORE_SCALES,
)
from matinee.sources.feeds import read_feed, read_films
from matinee.storage.scratch import materialize


def film_scorecard(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish one wide table with every film and all four KPI measures."""
    columns = [
        *NAME_COLUMNS,
        "director",
        "release_decade",
        "release_date",
        *RETURN_COLUMNS,
        *OPENING_COLUMNS,
    ]
    films = materialize(read_films(spark, folder, *columns))
    return Lake(spark, root).write(overview.SCORECARD, overview.film_scorecard(films))


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue and ROI by genre, decade and season, with all subtotals."""
    films = read_films(
        spark,
        folder,
        "genre",
        "release_decade",
        "release_date",
        "director",
        *RETURN_COLUMNS
    )
    return overview.kpi_cube(films)


def seasons_from_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue, parsing ISO, day-first and US date formats."""
    films = read_films(spark, folder, "release_date", "global_box_office")
    return seasons.seasons_from_mixed_dates(films)


def top_films_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 highest-grossing films per season."""
    films = read_films(
        spark, folder, *NAME_COLUMNS, "release_date", "global_box_office"
    )
    return seasons.top_films_per_season(films)


def best_season_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Rank seasons by mean revenue within each genre."""
    films = read_films(spark, folder, "genre", "release_date", "global_box_office")
    return seasons.best_season_by_genre(films)


def genre_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue and market share by genre and year."""
    films = read_films(spark, folder, "genre", "release_year", "global_box_office")
    return market.genre_share_by_year(films)


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each genre's revenue is in its top films."""
    films = read_films(spark, folder, "genre", "global_box_office")
    return market.revenue_concentration(films)


def roi_by_budget_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROI and break-even rate per budget decile."""
    films = read_films(spark, folder, *RETURN_COLUMNS)
    return returns.roi_by_budget_decile(films)


def roi_standing_in_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Rank films by ROI within each genre."""
    films = read_films(spark, folder, *NAME_COLUMNS, *RETURN_COLUMNS)
    return returns.roi_standing_in_genre(films)


def rating_roi_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between review scores and ROI per genre."""
    films = read_films(spark, folder, "genre", *RETURN_COLUMNS, *SCORE_SCALES)
    return returns.rating_roi_correlation(films)


def clipped_roi_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean ROI per genre, excluding outliers."""
    films = read_films(spark, folder, "genre", *RETURN_COLUMNS)
    return clipping.clipped_roi_by_genre(films)


def holdover_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidates for an extended theatrical run."""
    films = read_films(spark, folder, *NAME_COLUMNS, *OPENING_COLUMNS)
    return openings.holdover_candidates(films)


def opening_class_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize film performance by opening class and decade."""
    films = read_films(spark, folder, "release_decade", *MONEY_COLUMNS, "imdb_rating")
    return openings.opening_class_outcomes(films)


def opening_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate alternative thresholds for the opening classes."""
    films = read_films(spark, folder, "genre", *OPENING_COLUMNS)
    return openings.opening_threshold_sweep(films)


def director_ranking_with_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Return the director ranking with each director's mean ROI."""
    films = read_films(spark, folder, "director", *RETURN_COLUMNS, "imdb_rating")
    return directors.director_ranking_with_roi(films)


def top_directors_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten directors per genre."""
    films = read_films(spark, folder, "genre", *CREDIT_COLUMNS)
    return directors.top_directors_per_genre(films)


def director_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each director's cumulative score by release year."""
    films = read_films(spark, folder, "release_year", *CREDIT_COLUMNS)
    return directors.director_track_record(films)


def comparable_films(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark each film against earlier films of its genre with a similar budget."""
    films = read_films(spark, folder, *NAME_COLUMNS, *RETURN_COLUMNS)
    return comparables.comparable_films(films)


def approx_roi_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate ROI quantiles per genre."""
    films = read_films(spark, folder, "genre", *RETURN_COLUMNS)
    return estimates.approx_roi_quantiles(films)


def approx_catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct title and director counts by genre and decade."""
    films = read_films(spark, folder, "genre", "release_decade", "title", "director")
    return estimates.approx_catalog_counts(films)


def sampled_season_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the season table from a 10% sample of films."""
    return estimates.sampled_season_estimate(read_feed(spark, folder, "movies"))
