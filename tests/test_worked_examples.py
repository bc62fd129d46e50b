"""Tests for report edge cases using small datasets and hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from math import log, sqrt

import pytest

from matinee.cli import get_feed_jobs
from tests.support import assert_rows, make_movie_row, collect_rows, write_feed

COLUMN_ALIASES = {
    "year": "release_year",
    "date": "release_date",
    "budget": "production_budget",
    "revenue": "global_box_office",
    "us": "us_box_office",
    "day": "opening_day_sales",
    "week": "first_week_us_sales",
    "imdb": "imdb_rating",
}


def make_movie_rows(columns, *rows):
    """Build raw movie rows from space-separated column names and value tuples. Titles are unique by default."""
    columns = [COLUMN_ALIASES.get(column, column) for column in columns.split()]
    return [
        make_movie_row(**{"title": f"Film {i}", **dict(zip(columns, row))})
        for i, row in enumerate(rows)
    ]


def make_update_rows(columns, *rows):
    return [
        {"update_id": update_id, **row}
        for update_id, row in enumerate(make_movie_rows(columns, *rows))
    ]


def ratings(*rows):
    return [dict(zip(("title", "year", "rating"), row)) for row in rows]


def january_timestamp(day):
    return datetime(2025, 1, day, 23, 59)


@dataclass
class Example:
    tables: dict
    columns: str
    expected: list
    where: str = "true"


EXAMPLES = {
    "comparable_films": Example(
        {
            "movies": make_movie_rows(
                "year budget revenue",
                *[(2006, 100, 60), (2005, 50, 10), (2001, 200, 30)],
                *[
                    (2005, 49.99, 7),
                    (2005, 200.01, 7),
                    (2000, 100, 7),
                    (2006, 100, 7),
                    (2005, 100, 0),
                ],
            )
        },
        "comparables comparable_revenue performance",
        [(2, 20, 3)],
        where="global_box_office = 60",
    ),
    "revenue_concentration": Example(
        {
            "movies": make_movie_rows(
                "genre revenue",
                ("A", 50),
                ("A", 30),
                ("A", 10),
                ("A", 10),
                ("A", 0),
                ("B", 9),
            )
        },
        "*",
        [("A", 4, 100, (-30 - 10 + 30 + 150) / 400, 2, 0.5), ("B", 1, 9, 0, 1, 1)],
    ),
    "roi_by_budget_decile": Example(
        {
            "movies": make_movie_rows(
                "budget revenue",
                (10, 0),
                (10, 10),
                (10, 50),
                (20, 10),
                (40, 80),
                (0, 5),
            )
        },
        "*",
        [
            (1, 3, 10, 10, 1, 0, 2, 2 / 3),
            (7, 1, 20, 20, -0.5, -0.5, 0.5, 0),
            (9, 1, 40, 40, 1, 1, 2, 1),
        ],
    ),
    "kpi_cube": Example(
        {
            "movies": make_movie_rows(
                "genre year director budget revenue",
                *[
                    ("A", 1999, "Jo", 10, 20),
                    ("A", 2000, "Jo", 10, 50),
                    ("A", 2000, None, 0, 7),
                ],
                ("B", 2000, "Jo", 1, 1),
            )
        },
        "genre peliculas directors revenue_total roi_promedio roi_mediana",
        [("A", 3, 1, 77, 2.5, 2.5), ("B", 1, 1, 1, 0, 0), (None, 4, 1, 78, 5 / 3, 1)],
        where="release_decade IS NULL AND temporada IS NULL",
    ),
    "film_scorecard": Example(
        {
            "movies": make_movie_rows(
                "director budget revenue day us date",
                ("Jo", 10, 30, 8, 100, "2000-06"),
                ("Jo",),
                ("Al",),
            )
        },
        "title roi mes temporada ratio_arranque tipo_arranque score_ponderado",
        [
            ("Film 0", 2, 6, "invierno", 0.08, "arranque_normal", 30 * log(2)),
            ("Film 1", None, None, "sin_fecha", None, None, 30 * log(2)),
            ("Film 2", None, None, "sin_fecha", None, None, None),
        ],
    ),
    "seasons_from_mixed_dates": Example(
        {
            "movies": make_movie_rows(
                "date revenue",
                ("2001", 1),
                (" 04-03-2001", 2),
                ("04/03/2001", 4),
                ("30-02-2001", -8),
            )
        },
        "*",
        [
            *[("iso", 1, "verano_uy", 1, 1), ("day_first", 3, "otono", 1, 2)],
            *[("month_first", 4, "otono", 1, 4), ("none", None, "sin_fecha", 1, -8)],
        ],
    ),
    "top_films_per_season": Example(
        {
            "movies": make_movie_rows(
                "revenue date", *[(2,)] * 99, (1,), (1,), (0, "2000-07")
            )
        },
        "temporada place title season_share",
        [("sin_fecha", 100, "Film 100", 1 / 200), ("invierno", 1, "Film 101", None)],
        where="global_box_office < 2",
    ),
    "best_season_by_genre": Example(
        {
            "movies": make_movie_rows(
                "date revenue",
                ("2000-1", 10),
                ("2000-12", 30),
                ("2000-4", 20),
                ("2000-7", 4),
                (None, 99),
            )
        },
        "temporada peliculas revenue_promedio lift place",
        [
            ("verano_uy", 2, 20, 1.25, 1),
            ("otono", 1, 20, 1.25, 1),
            ("invierno", 1, 4, 0.25, 3),
        ],
    ),
    "genre_share_by_year": Example(
        {
            "movies": make_movie_rows(
                "genre year revenue",
                ("A", 2000, 10),
                ("A", 2001, 30),
                ("A", 2005, 0),
                ("B", 2001, 10),
            )
        },
        "genre release_year year_share growth_factor revenue_5y",
        [
            ("A", 2000, 1, None, 10),
            ("A", 2001, 0.75, 3, 40),
            ("A", 2005, None, None, 30),
            ("B", 2001, 0.25, None, 10),
        ],
    ),
    "roi_standing_in_genre": Example(
        {
            "movies": make_movie_rows(
                "budget revenue", (1, 3), (2, 6), (1, 1), (1, None), (0, 9)
            )
        },
        "title roi place roi_percentile",
        [
            ("Film 0", 2, 1, 1),
            ("Film 1", 2, 1, 1),
            ("Film 2", 0, 3, 0.5),
            ("Film 3", -1, 4, 0.25),
        ],
    ),
    "rating_roi_correlation": Example(
        {
            "movies": make_movie_rows(
                "budget revenue imdb rotten_tomatoes_score",
                (1, 1, 0, 5),
                (1, 2, 0, 100),
                (1, 6, 3),
                (1, 9, 10.5, -1),
            )
        },
        "measure peliculas pearson spearman",
        [
            ("imdb_rating", 3, 9 / sqrt(6 * 14), 1.5 / sqrt(1.5 * 2)),
            ("rotten_tomatoes_score", 2, None, None),
        ],
    ),
    "holdover_candidates": Example(
        {
            "movies": make_movie_rows(
                "genre day us",
                ("A", 1, 100),
                ("A", 1, 200),
                ("A", 24, 300),
                ("B", 1, 200),
                ("C", 1, 50),
            )
        },
        "title peer_median place",
        [("Film 1", 200, 1), ("Film 3", 200, 1), ("Film 4", 50, 3)],
    ),
    "opening_class_outcomes": Example(
        {
            "movies": make_movie_rows(
                "day us week budget revenue imdb",
                (15, 100, 40, 1, 2, 6),
                (90, 300, 0, 1, 5, 75),
                (1, 100),
            )
        },
        "tipo_arranque peliculas decade_share week_share roi_mediana rating_promedio",
        [
            ("explota_y_cae", 2, 2 / 3, 0.4, 2.5, 6),
            ("traccion_sostenida", 1, 1 / 3, None, None, None),
        ],
    ),
    "opening_threshold_sweep": Example(
        {"movies": make_movie_rows("day us", (15, 100), (58, 200), (0, 100))},
        "threshold_pct peliculas film_share us_revenue",
        [
            (15, 2, 1, 300),
            (16, 1, 0.5, 200),
            (29, 1, 0.5, 200),
            (30, 0, 0, 0),
            (50, 0, 0, 0),
        ],
        where="threshold_pct IN (15, 16, 29, 30, 50, 51)",
    ),
    "director_ranking_with_roi": Example(
        {
            "movies": make_movie_rows(
                "director budget revenue imdb",
                ("Jo", 10, 30, 8),
                ("Jo", 0, 10),
                ("Jo", 5, 0, 1),
                (None, 1, 9),
            )
        },
        "*",
        [("Jo", 2, 20, 40, 2, 8, 20 * log(3))],
    ),
    "top_directors_per_genre": Example(
        {
            "movies": make_movie_rows(
                "genre director revenue",
                *(("A", director, 5) for director in "kjihgfedcba"),
                ("B", "k", 1),
            )
        },
        "genre place director genre_focus",
        [("A", 10, "j", 1), ("B", 1, "k", 0.5)],
        where="director >= 'j'",
    ),
    "director_track_record": Example(
        {
            "movies": make_movie_rows(
                "director year revenue",
                ("J", 1990, 10),
                ("J", 1990, 20),
                ("J", 1992, 0),
                ("J", 1995, 60),
            )
        },
        "release_year films_to_date score_to_date previous_year score_before",
        [(1990, 2, 15 * log(3), None, None), (1995, 3, 30 * log(4), 1990, 15 * log(3))],
    ),
    "check_required_columns": Example(
        {
            "landing_files": [
                {
                    "file_id": file_id,
                    "source_name": "movies",
                    "dialect": "backslash",
                    "header_line": header,
                }
                for file_id, header in enumerate(
                    [" TITLE,Genre,Global Box Office", "title,genre,Genre", None]
                )
            ],
            "landing_lines": [
                {"line_id": line_id, "file_id": 0, "line_text": ""}
                for line_id in range(2)
            ],
        },
        "*",
        [
            *[
                (0, "raw", None, False, True, 0),
                (0, "top_peliculas", "release_year", False, False, 2),
            ],
            *[
                (1, "raw", None, True, False, 0),
                (2, "raw", "genre,title", False, False, 0),
            ],
        ],
        where="target = 'raw' OR file_id = 0 AND target = 'top_peliculas'",
    ),
    "quarantine_rejected_movies": Example(
        {
            "movies": make_movie_rows(
                "title genre year",
                *[(" ", " ")] * 3,
                *[("", None)] * 2,
                ("a", ""),
                ("b", "A", "3e9"),
                ("c",),
            )
        },
        "title reason dropped_rows",
        [
            (" ", "repeat", 2),
            (None, "no_title", 2),
            ("a", "no_genre", 1),
            ("b", "bad_year", 1),
        ],
    ),
    "numeric_column_profile": Example(
        {
            "movies": make_movie_rows(
                "budget", *zip(["", None, "NaN", "N/A", " ", "0", "-3", " 1.5E1 "])
            )
        },
        "*",
        [("production_budget", 2, 1, 2, 3, 1, 1, -3, 15, 4, " ")],
        where="column_name = 'production_budget'",
    ),
    "export_drift": Example(
        {
            "movies": make_movie_rows("budget", *zip([1, 2, 3, 4, "NaN"])),
            "movie_updates": make_update_rows("budget", (3,), (3,), (9,)),
        },
        "*",
        [
            ("production_budget", 4, 3, 2.5, 3, 0.5),
            ("release_year", 5, 3, 2000, 2000, 0),
        ],
        where="max_gap IS NOT NULL",
    ),
    "repeated_film_keys": Example(
        {
            "movies": make_movie_rows(
                "title year director revenue",
                *[
                    ("A", "1999", "Jo", 5),
                    ("A", "1999.0", "Jo", 5),
                    ("A", 1999, None, 2),
                    ("a", 1999, "Jo", 5),
                ],
            )
        },
        "*",
        [("A", 1999, 3, 2, 1, 12, 7)],
    ),
    "implausible_figures": Example(
        {
            "movies": make_movie_rows(
                "day week us revenue imdb date",
                (5, 5, 5, 5, 10, "2000"),
                (9, 0, 8, -1, "NaN"),
                (4, 3, 2, 1),
            )
        },
        "title rule_name",
        [("Film 1", "negative_money"), ("Film 1", "rating_range")]
        + [
            ("Film 2", rule)
            for rule in ("day_above_week", "week_above_us", "us_above_global")
        ],
    ),
    "kpi_reconciliation": Example(
        {
            "movies": make_movie_rows(
                "budget revenue director day us",
                (5, 0, "Jo"),
                (0, 7, "Jo"),
                (5, 2, None, 1, 1),
            )
        },
        "kpi films_in films_out revenue_in revenue_out zero_revenue_in",
        [("roi", 2, 1, 2, 7, 1), ("temporada", 3, 0, 9, 0, 1)]
        + [("directores", 1, 2, 7, 2, 0), ("arranque", 1, 2, 2, 7, 0)],
    ),
    "film_ratings_join": Example(
        {
            "movies": make_movie_rows(
                "title", ("Él  Va",), (" él va",), ("El Va",), (" ",)
            ),
            "ratings": ratings(
                ("ÉL VA", 2000, 0),
                ("él va", 2000, 10),
                ("él va", 2000, 11),
                (" ", 2000, 5),
            ),
        },
        "title matched_ratings source_rating",
        [("Él  Va", 2, 5), (" él va", 2, 5), ("El Va", 0, None), (" ", 0, None)],
    ),
    "rating_source_agreement": Example(
        {
            "movies": make_movie_rows(
                "title imdb", ("a", 4), ("A", 6), ("b", 9), ("c", "NaN"), ("d", 1)
            ),
            "ratings": ratings(
                ("a", 2000, 7),
                ("b", 2000, 8),
                ("c", 2000, 5),
                ("d", 2001, 1),
                ("e", None, 1),
            ),
        },
        "*",
        [("2000s", 1, 1, 3, 2, 7, 7.5, 1.5)],
    ),
    "director_rank_movement": Example(
        {
            "movies": make_movie_rows(
                "director revenue", ("Al", 9), ("Bo", 5), ("Cy", 5), ("Di", 1)
            ),
            "movie_updates": make_update_rows("director revenue", ("Ed", 3), ("Bo", 2)),
        },
        "director place_before place_after movement",
        [
            ("Al", 1, None, "left"),
            ("Bo", 2, 3, "down"),
            ("Cy", 2, 1, "up"),
            ("Di", 4, 4, "same"),
        ]
        + [("Ed", None, 2, "entered")],
    ),
    "republish_kpis_after_merge": Example(
        {
            "movies": make_movie_rows("budget revenue", (1, 5), (1, 7)),
            "movie_updates": make_update_rows("director revenue", ("Jo", 100)),
        },
        "row_count revenue_sum",
        [(1, 7.0), (1, 7.0), (1, 107.0), (2, 107.0), (1, 100.0), (0, None), (0, None)],
    ),
    "backfill_roi_history": Example(
        {
            "movies": make_movie_rows(
                "title budget revenue", ("a", 1, 2), ("a", 1, 3), ("b", 1, 10)
            ),
            "movie_updates": make_update_rows(
                "title budget revenue exported_at arrived_at",
                *[
                    (None, 1, 1, january_timestamp(1), january_timestamp(1)),
                    ("a", 1, 6, january_timestamp(2), january_timestamp(2)),
                ],
                *[
                    ("a", 1, 99, january_timestamp(1), january_timestamp(5)),
                    ("b", 0, 1, None, january_timestamp(5)),
                ],
            ),
        },
        "snapshot_day roi_promedio roi_mediana peliculas revenue_total",
        [
            (date(2025, 1, 1), 4, 2, 3, 15),
            (date(2025, 1, 2), 7, 7, 2, 16),
            (date(2025, 1, 5), 5, 5, 1, 6),
        ],
    ),
    "consolidate_films": Example(
        {
            "movies": make_movie_rows(
                "title year director genre budget revenue imdb",
                *[
                    ("b", 1999, "Jo", "War", 0, 5, "NaN"),
                    ("B", 2000, "Jo", "Epic", 0, 7),
                    ("B", 2001, "Jo", "Epic", 3),
                ],
                ("c", 2000, "Jo", "War", 0, 1, "NaN"),
            )
        },
        "title release_decade genre production_budget global_box_office us_box_office imdb_rating merged_rows",
        [
            ("b", "1990s", "Epic", 3, 7, 0, None, 3),
            ("c", "2000s", "War", 0, 1, 0, None, 1),
        ],
    ),
    "diff_deliveries": Example(
        {
            "movies": make_movie_rows(
                "title genre budget director",
                ("a", "War", 1, "Jo"),
                ("a", "Epic", 100, "Jo"),
            ),
            "landing_files": [
                {
                    "file_id": file_id,
                    "source_name": "movies",
                    "dialect": "backslash",
                    "header_line": header,
                }
                for file_id, header in enumerate(
                    ["Production Budget,Title,Genre,Release Year", "Title,Genre"]
                )
            ],
            "landing_lines": [
                {"line_id": line_id, "file_id": line_id // 3, "line_text": line}
                for line_id, line in enumerate(
                    ["100.0,a,War,2000", ",a,war,2000", "1,a,War,2001", "a,War"]
                )
            ],
        },
        "status changed_columns",
        [
            ("same", None),
            ("changed", "genre,production_budget"),
            ("new", None),
            ("no_year", None),
        ],
    ),
    "stream_landed_ratings": Example(
        {
            "landing_files": [
                {
                    "file_id": file_id,
                    "source_name": "ratings",
                    "dialect": "doubled",
                    "header_line": header,
                }
                for file_id, header in enumerate(["Rating,Title", "Title", "Rating"])
            ],
            "landing_lines": [
                {"line_id": line_id, "file_id": line_id // 4, "line_text": line}
                for line_id, line in enumerate(
                    ["7,a", '7,"a"', 'x,"b', 'c"', "a", "", " ", '""', "5"]
                )
            ],
        },
        "file_id title rating year",
        [(0, "a", 7, None), (0, "b\nc", None, None), (1, "a", None, None)],
    ),
    "stream_clean_updates": Example(
        {
            "movie_updates": make_update_rows(
                "title budget exported_at",
                ("a", ""),
                ("a", None),
                ("a", 0),
                ("a", 0, january_timestamp(1)),
            )
        },
        "title production_budget exported_at",
        [("a", 0.0, None), ("a", 0.0, None), ("a", 0.0, january_timestamp(1))],
    ),
    "stream_ratings_by_genre": Example(
        {
            "movies": make_movie_rows(
                "title genre", ("a", "War"), ("A", "War"), ("a", "Epic"), ("b", "War")
            ),
            "ratings": ratings(
                *[("a", 2000, 2)] * 2,
                ("A ", 2000, 4),
                ("b", 2000, 9),
                ("b", 2000, 75),
                ("c", 2000, 1),
            ),
        },
        "*",
        [("War", 3, 5, 2), ("Epic", 2, 3, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future of each selected example's rows. Jobs this small mostly wait, so they run concurrently."""

    def run_example(name, folder):
        example = EXAMPLES[name]
        report_df = get_feed_jobs()[name](
            spark.newSession(), write_feed(folder, **example.tables)
        )
        return collect_rows(
            report_df.filter(example.where).select(*example.columns.split())
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as streaming_pool:
        pools_by_job = {
            name: streaming_pool if name.startswith("stream_") else batch_pool
            for name in job_names
        }
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp("feed"))
            for name, pool in pools_by_job.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    assert_rows(results[name].result(), EXAMPLES[name].expected)
