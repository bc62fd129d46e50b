"""Tests that models outperform simple baselines on holdout data without target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from matinee.analytics.seasons import filter_known_revenue_and_season
from matinee.models import predictions, queries
from matinee.models.anomalies import unusual_film_scores
from matinee.models.director_effects import adjusted_director_effects
from matinee.models.forecast import forecast_season_revenue
from matinee.models.moments import estimate_moments_with_nulls
from matinee.models.segments import film_segments
from matinee.operators.measures import with_opening
from matinee.sources.feeds import read_films
from tests.support import (
    disable_broadcast_and_coalescing,
    assert_rows,
    create_films_df,
    make_movie_row,
)

FEATURE_COLUMNS = ["budget_z", "return_z", "opening_z"]


def table(df):
    return df.toArrow().to_pandas()


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


@pytest.fixture(params=["small_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_us_revenue_model_beats_constant_multiplier_baseline(spark, folder):
    openings = table(with_opening(read_films(spark, folder)))
    multiplier = np.exp(
        -np.log(openings.query("release_year < 2015").ratio_arranque).mean()
    )
    result = table(queries.predict_us_box_office(spark, folder))
    baseline_error = mean_absolute_log_error(
        result.opening_day_sales * multiplier, result.us_box_office
    )
    assert len(result) == (openings.release_year >= 2015).sum()
    assert (
        mean_absolute_log_error(result.predicted_us, result.us_box_office)
        <= 0.85 * baseline_error
    )


def test_opening_classifier_beats_majority_class_baseline(spark, folder):
    (majority_class,) = table(
        with_opening(read_films(spark, folder)).where("release_year < 2015")
    ).tipo_arranque.mode()
    result = table(queries.predict_opening_class(spark, folder))
    assert (result.predicted_class == result.tipo_arranque).mean() >= (
        result.tipo_arranque == majority_class
    ).mean() + 0.05


def test_break_even_probabilities_meet_auc_and_calibration_thresholds(spark, folder):
    result = table(queries.predict_break_even(spark, folder))
    positive_count = result.broke_even.sum()
    negative_count = (~result.broke_even).sum()
    auc = (
        result.probability.rank()[result.broke_even].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert auc >= 0.65
    assert result.probability.mean() == pytest.approx(result.broke_even.mean(), abs=0.1)


def test_budget_imputation_beats_mean_baseline(spark, folder):
    films = table(read_films(spark, folder))
    training = films.query("production_budget > 0 and release_year % 5 != 0")
    result = table(queries.impute_missing_budgets(spark, folder))
    holdout = result.query("film_group == 'holdout'")
    baseline_error = mean_absolute_log_error(
        np.exp(np.log(training.production_budget).mean()), holdout.production_budget
    )
    assert len(result) == (films.production_budget >= 0).sum() - len(training)
    assert (
        mean_absolute_log_error(holdout.estimated_budget, holdout.production_budget)
        <= 0.7 * baseline_error
    )


@pytest.mark.parametrize(
    "model, hidden, of_films, estimate",
    [
        (
            predictions.predict_us_box_office,
            "us_box_office",
            "release_year >= 2015",
            "predicted_us",
        ),
        (
            predictions.predict_opening_class,
            "opening_day_sales",
            "release_year >= 2015",
            "predicted_class",
        ),
        (
            predictions.predict_break_even,
            "global_box_office",
            "release_year >= 2015",
            "probability",
        ),
        (
            predictions.impute_missing_budgets,
            "production_budget",
            "release_year % 5 = 0",
            "estimated_budget",
        ),
        (
            forecast_season_revenue,
            "global_box_office",
            "release_year >= 2020",
            "revenue_forecast",
        ),
    ],
)
def test_edge_case_predictions_are_finite_without_target_leakage(
    spark, odd_folder, model, hidden, of_films, estimate
):
    films_df = read_films(spark, odd_folder)
    perturbed_df = films_df.withColumn(
        hidden, expr(f"if({of_films}, {hidden} * 37, {hidden})")
    )
    predictions_df = model(films_df).select("genre", "release_year", estimate)
    with disable_broadcast_and_coalescing(spark):
        assert_rows(model(perturbed_df).select(predictions_df.columns), predictions_df)
    values = table(predictions_df)[estimate]
    assert len(values) and values.notna().all()
    assert values.dtype == object or (np.isfinite(values) & (values >= 0)).all()


@pytest.mark.parametrize("training_films", [0, 1])
def test_us_revenue_model_handles_zero_or_one_training_rows(spark, training_films):
    training_rows = [
        make_movie_row(opening_day_sales=1, us_box_office=10)
    ] * training_films
    holdout_row = make_movie_row(
        genre="New",
        director="New",
        release_year=2020,
        opening_day_sales=5,
        us_box_office=7,
    )
    (result,) = predictions.predict_us_box_office(
        create_films_df(spark, [*training_rows, holdout_row])
    ).collect()
    assert result.predicted_us == pytest.approx(50 if training_films else 5)


@pytest.mark.parametrize(
    "feed, allowed",
    [("small_folder", 1.5), ("sample_folder", 1.5), ("large_folder", 0.8)],
)
def test_forecast_error_is_bounded_relative_to_historical_mean_baseline(
    spark, request, feed, allowed
):
    folder = request.getfixturevalue(feed)
    series_keys = ["genre", "temporada"]
    revenue_df = filter_known_revenue_and_season(
        read_films(
            spark, folder, "genre", "release_year", "release_date", "global_box_office"
        )
    )
    yearly_revenue = table(
        revenue_df.groupBy(*series_keys, "release_year").agg(
            F.sum("global_box_office").alias("truth")
        )
    )
    means = (
        yearly_revenue.query("1990 <= release_year < 2020")
        .groupby(series_keys)
        .truth.sum()
        .rename("baseline")
        / 30
    )
    result = (
        table(queries.forecast_season_revenue(spark, folder))
        .join(means, series_keys)
        .merge(yearly_revenue, how="left")
    )
    result = result.fillna({"baseline": 0, "truth": 0})

    assert (
        len(result)
        == 5 * yearly_revenue.query("release_year < 2020").groupby(series_keys).ngroups
    )
    assert np.allclose(result.revenue_total, result.truth)
    assert (result.revenue_forecast - result.truth).abs().sum() <= allowed * (
        result.baseline - result.truth
    ).abs().sum()


def test_segments_are_compact_and_numbered_by_budget(spark, folder):
    result = table(queries.film_segments(spark, folder))
    points = result[FEATURE_COLUMNS].to_numpy()
    centroids = result.groupby("segment")[FEATURE_COLUMNS].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.std(axis=0), 1)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5, 6]
        and centroids.budget_z.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(result)), result.segment - 1].sum()
        <= 0.55 * (points**2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_segment_count_matches_distinct_point_count(spark, distinct):
    budgets = [1] * 300 + [2**power for power in range(distinct)]
    rows = [
        make_movie_row(
            production_budget=b,
            global_box_office=2 * b,
            opening_day_sales=1,
            us_box_office=9,
        )
        for b in budgets
    ]
    result = (
        table(film_segments(create_films_df(spark, rows)))
        .drop_duplicates()
        .sort_values("budget_z")
    )
    assert list(result.segment) == list(range(1, distinct + 1))
    assert not result.return_z.any() and not result.opening_z.any()


def assert_effects_minimise_the_penalised_error(films_df):
    training = table(films_df.where("director IS NOT NULL AND global_box_office > 0"))
    director_dummies = pd.get_dummies(training.director, dtype=float)
    design_matrix = np.hstack(
        [
            director_dummies,
            pd.get_dummies(training.genre + "/" + training.release_decade, dtype=float),
        ]
    )
    ridge_penalty = np.diag(
        5.0 * (np.arange(design_matrix.shape[1]) < director_dummies.shape[1])
    )
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + ridge_penalty,
        design_matrix.T @ np.log(training.global_box_office),
    )

    result = table(adjusted_director_effects(films_df)).set_index("director")
    assert result.peliculas.to_dict() == training.director.value_counts().to_dict()
    assert np.allclose(
        result.revenue_factor[director_dummies.columns],
        np.exp(coefficients[: director_dummies.shape[1]]),
        rtol=1e-3,
    )


def test_director_effects_match_closed_form_solution(spark, sample_folder):
    assert_effects_minimise_the_penalised_error(read_films(spark, sample_folder))


def test_director_effects_converge_with_sparsely_connected_markets(spark):
    primary_genre_rows = [
        make_movie_row(director=n, genre=n, global_box_office=10**n)
        for n in range(5)
        for _ in range(400)
    ]
    cross_genre_rows = [
        make_movie_row(director=n, genre=n + 1, global_box_office=10**n)
        for n in range(5)
    ]
    with disable_broadcast_and_coalescing(spark):
        assert_effects_minimise_the_penalised_error(
            create_films_df(spark, primary_genre_rows + cross_genre_rows)
        )


def test_injected_anomalies_are_flagged_with_correct_suspect_column(
    spark, sample_folder
):
    is_injected = expr(
        "hash(title) % 100 = 0 AND production_budget > 1e5 AND global_box_office > 0"
    )
    corrupted_budget = when(is_injected, col("production_budget") / 1000).otherwise(
        col("production_budget")
    )
    films_df = read_films(spark, sample_folder).withColumns(
        {
            "production_budget": corrupted_budget,
            "genre": when(is_injected, "planted").otherwise("as it was"),
        }
    )
    scores = table(unusual_film_scores(films_df))
    injected = scores.query("genre == 'planted'")
    unmodified = scores.query("genre != 'planted'")

    assert len(scores) == films_df.count() and len(injected) > 50
    assert (injected.oddness > 3).mean() > 0.95 and (
        unmodified.oddness > 3
    ).mean() < 0.05
    assert (injected.suspect_column == "production_budget").mean() > 0.95


def test_anomaly_scores_are_finite_for_edge_case_rows(spark, odd_folder):
    assert np.isfinite(
        table(queries.unusual_film_scores(spark, odd_folder)).oddness
    ).all()
    sparse_scores_df = unusual_film_scores(
        create_films_df(
            spark,
            [make_movie_row(), make_movie_row(title="Priced", production_budget=5)],
        )
    )
    assert_rows(
        sparse_scores_df.where("title != 'Priced'").select("oddness", "suspect_column"),
        [(0.0, None)],
    )


@pytest.mark.parametrize("one_in", [2, 5, 50])
def test_budget_outlier_is_flagged_when_many_budgets_are_missing(spark, one_in):
    budgets, revenue_multipliers = np.exp(
        np.random.default_rng(0).normal([[16], [1]], [[1], [0.5]], (2, 4000))
    )
    rows = [
        make_movie_row(
            production_budget=budget if i % one_in == 0 else None,
            global_box_office=budget * multiplier,
        )
        for i, (budget, multiplier) in enumerate(zip(budgets, revenue_multipliers))
    ]
    rows.append(
        make_movie_row(title="Planted", production_budget=3, global_box_office=15e6)
    )
    scores = table(unusual_film_scores(create_films_df(spark, rows)))
    assert (
        scores.query("title == 'Planted'").oddness.item() > 10
        and (scores.oddness > 3).mean() < 0.01
    )


def test_false_positive_rate_is_low_when_no_row_is_complete(spark):
    noise = np.random.default_rng(1).standard_normal(1000)
    rows = [make_movie_row(imdb_rating=6 + z) for z in noise]
    rows += [make_movie_row(rotten_tomatoes_score=60 + 9 * z) for z in noise]
    assert (
        table(unusual_film_scores(create_films_df(spark, rows))).oddness > 3
    ).mean() < 0.01


def test_moment_estimates_weight_null_patterns_by_row_count(spark):
    df = spark.range(100_000).selectExpr(
        "IF(id < 95000, 10, 0) + id % 2 AS always",
        "IF(id < 95000, id % 5, NULL) AS mostly",
    )
    model, row_count = estimate_moments_with_nulls(df, df.columns)
    assert row_count == 100_000 and model.mean[0] == pytest.approx(10, abs=0.01)
    assert model.covariance[0, 0] == pytest.approx(5, abs=0.01)


def test_forecast_uses_full_history(spark):
    def forecast_by_genre(*periods):
        rows = [
            make_movie_row(
                genre=genre,
                release_year=year,
                release_date="2000-01",
                global_box_office=revenue / 50,
            )
            for genre, years, revenue in periods
            for year in [*years] * 50
        ]
        forecast_df = forecast_season_revenue(create_films_df(spark, rows)).where(
            "release_year = 2020"
        )
        return dict(forecast_df.select("genre", "revenue_forecast").collect())

    recent_periods = [
        ("Drama", range(1990, 2020), 100),
        ("War", range(1990, 2020), 100),
    ]
    assert forecast_by_genre(("Drama", [2019], 100)) == pytest.approx(
        {"Drama": 100}, rel=0.02
    )
    assert forecast_by_genre(*recent_periods) == pytest.approx(
        {"Drama": 100, "War": 100}, rel=0.02
    )
    full_history_forecast = forecast_by_genre(
        *recent_periods,
        ("Drama", range(1950, 1990), 100),
        ("Western", range(1950, 1990), 100),
    )
    assert (
        full_history_forecast["Drama"]
        > 1.2 * full_history_forecast["War"]
        > full_history_forecast["Western"]
        > 0
    )


def test_segmentation_raises_on_non_convergence(spark, small_folder, monkeypatch):
    monkeypatch.setattr("matinee.models.segments._MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="still moving"):
        queries.film_segments(spark, small_folder)
