"""Test exact distinct director counts in the KPI cube."""

import re

from matinee.analytics.overview import kpi_cube
from tests.support import (
    assert_rows,
    create_films_df,
    make_movie_row,
    get_physical_plan,
)


def test_counts_distinct_directors_without_grouping_cube_cells_by_director(spark):
    credits = [
        ("Ana", "Drama", 1991),
        ("Ana", "Drama", 2001),
        ("Ana", "War", 2001),
        ("Bo", "War", 2002),
    ]
    rows = [
        make_movie_row(director=director, genre=genre, release_year=year)
        for director, genre, year in credits
    ]
    cube_df = kpi_cube(create_films_df(spark, [*rows, make_movie_row(genre="Noir")]))
    assert not re.search(
        r"keys?=\[[^\]]*temporada#\d+, director#", get_physical_plan(cube_df)
    )
    assert_rows(
        cube_df.filter("temporada IS NULL").select(
            "genre", "release_decade", "peliculas", "directors"
        ),
        [("Drama", "1990s", 1, 1), ("Drama", "2000s", 1, 1), ("Drama", None, 2, 1)]
        + [
            ("War", "2000s", 2, 2),
            ("War", None, 2, 2),
            ("Noir", "2000s", 1, 0),
            ("Noir", None, 1, 0),
        ]
        + [(None, "1990s", 1, 1), (None, "2000s", 4, 2), (None, None, 5, 2)],
    )
