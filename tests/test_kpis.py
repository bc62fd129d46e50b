"""Test the KPI tables: thresholds, optional columns, tie-breaking and physical plans."""

import math
import re

import pytest
from pyspark.sql.functions import lit

from matinee.operators import kpis, measures
from matinee.plans.lake import MOVIES, REPORTS
from matinee.sources.feeds import read_films
from tests.support import assert_rows, create_films_df, make_movie_row, collect_rows


def test_months_map_to_southern_hemisphere_seasons(spark):
    films_df = create_films_df(
        spark,
        [make_movie_row(release_date=f"2001-{month}-15") for month in range(1, 14)],
    )
    seasons = dict(
        collect_rows(measures.with_release_season(films_df).select("mes", "temporada"))
    )
    expected = (
        ["verano_uy"] * 2
        + ["otono"] * 3
        + ["invierno"] * 3
        + ["primavera"] * 3
        + ["verano_uy"]
    )
    assert seasons == {**dict(enumerate(expected, start=1)), None: "sin_fecha"}


def test_dates_are_parsed_year_first(spark):
    valid_dates = {
        "2001": 1,
        "2001-3": 3,
        " 2000-02-29 ": 2,
        "2001-06-30T23:30:00-05:00": 6,
        "2001-9-1 noon": 9,
    }
    invalid_dates = [
        "2001-02-29",
        "15-03-2001",
        "03/15/2001",
        "2001/03/15",
        "20010315",
        "12001-01-01",
        "2001-09 x",
        "TBA",
    ]
    films_df = create_films_df(
        spark,
        [make_movie_row(release_date=date) for date in [*valid_dates, *invalid_dates]],
    )
    months = dict(
        collect_rows(
            measures.with_release_month(films_df).select("release_date", "mes")
        )
    )
    assert months == {**valid_dates, **dict.fromkeys(invalid_dates)}


def test_supports_custom_date_format_and_calendar(spark):
    films_df = create_films_df(
        spark,
        [
            make_movie_row(release_date=date, global_box_office=10)
            for date in ("15-07-2001", "15-01-2001")
        ],
    )
    sales_df = kpis.sales_by_season(
        films_df, calendar={"summer": (6, 7, 8)}, date_format="dd-MM-yyyy"
    )
    assert_rows(sales_df, [("summer", 10, 10, 1), ("sin_fecha", 10, 10, 1)])


def test_missing_date_column_marks_all_films_undated(spark):
    films_df = create_films_df(
        spark, [make_movie_row(global_box_office=30), make_movie_row()]
    ).drop("release_date")
    assert collect_rows(kpis.sales_by_season(films_df)) == [("sin_fecha", 30, 15, 2)]


def test_opening_class_lower_bounds_are_inclusive(spark):
    sales = [
        (30, 200),
        (29, 200),
        (8, 100),
        (79, 1000),
        (60, 50),
        (0, 10),
        (10, 0),
        (-1, -10),
    ]
    films_df = create_films_df(
        spark,
        [
            make_movie_row(opening_day_sales=opening, us_box_office=total)
            for opening, total in sales
        ],
    )
    assert collect_rows(
        kpis.opening_by_film(films_df).select("ratio_arranque", "tipo_arranque")
    ) == [
        (1.2, "explota_y_cae"),
        (0.15, "explota_y_cae"),
        (0.145, "arranque_normal"),
        (0.08, "arranque_normal"),
        (0.079, "traccion_sostenida"),
    ]
    reclassified_df = measures.with_opening_class(
        measures.with_opening_ratio(films_df), high=1.0, low=0.15
    )
    counts = dict(collect_rows(reclassified_df.groupBy("tipo_arranque").count()))
    assert counts == {"explota_y_cae": 1, "arranque_normal": 1, "traccion_sostenida": 3}


def test_roi_interpolates_median_and_treats_missing_revenue_as_total_loss(spark):
    rows = [
        make_movie_row(production_budget=1, global_box_office=revenue)
        for revenue in (2, 3, 5, 11)
    ]
    rows += [
        make_movie_row(genre="drama", production_budget=5),
        make_movie_row(production_budget=-5),
        make_movie_row(global_box_office=99),
    ]
    roi_df = kpis.roi_by_genre(create_films_df(spark, rows))
    assert collect_rows(roi_df) == [
        ("Drama", 4.25, 3.0, 4, 21.0),
        ("drama", -1.0, -1.0, 1, 0.0),
    ]


def test_top_films_breaks_ties_by_title(spark):
    titles = [f"Film {i:03}" for i in range(101)]
    films_df = create_films_df(
        spark,
        [
            make_movie_row(title=title, global_box_office=5)
            for title in reversed(titles)
        ],
    )
    assert [row.title for row in kpis.top_films(films_df).collect()] == titles[:100]


@pytest.mark.parametrize("has_roi", [False, True])
@pytest.mark.parametrize("has_rating", [False, True])
def test_director_ranking_schema_depends_on_optional_columns(
    spark, has_roi, has_rating
):
    metrics = [(400, 8), (200, None), (0, 1)]
    rows = [
        make_movie_row(director="Ana", global_box_office=revenue, imdb_rating=rating)
        for revenue, rating in metrics
    ]
    films_df = create_films_df(spark, [*rows, make_movie_row(global_box_office=900)])
    films_df = films_df.withColumn("roi", lit("0.5")) if has_roi else films_df
    films_df = films_df if has_rating else films_df.drop("imdb_rating")

    (director_row,) = kpis.director_ranking(films_df).collect()
    assert list(director_row.asDict().items()) == [
        *{
            "director": "Ana",
            "peliculas": 2,
            "revenue_promedio": 300,
            "revenue_total": 600,
        }.items(),
        *([("roi_promedio", 0.5)] if has_roi else []),
        *([("rating_promedio", 8.0)] if has_rating else []),
        ("score_ponderado", pytest.approx(300 * math.log(3))),
    ]


def test_reports_prune_columns_and_avoid_python_udfs(spark, lake, small_folder, capsys):
    films_df = lake.write(MOVIES.table, read_films(spark, small_folder))
    plans = {}
    for report in REPORTS:
        report.build(films_df).explain("formatted")
        plans[report.name] = plan = capsys.readouterr().out
        scanned_columns = set(
            re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1))
        )
        assert (
            set(report.needs)
            <= scanned_columns
            <= {*report.needs, "title", "genre", "release_date", "imdb_rating"}
        )
        assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)

    assert "GreaterThan(production_budget,0.0)" in plans["revenue_por_pelicula"]
    assert "GreaterThan(opening_day_sales,0.0)" in plans["arranque_por_genero"]
    assert (
        "TakeOrderedAndProject" in plans["top_peliculas"]
        and "Exchange" not in plans["top_peliculas"]
    )


def test_feed_scan_pushes_down_title_not_null_filter(spark, small_folder, capsys):
    read_films(spark, small_folder, "genre").explain("formatted")
    assert re.search(r"PushedFilters: .*IsNotNull\(title\)", capsys.readouterr().out)
