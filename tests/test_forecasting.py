"""Model tests that check holdout accuracy and invariants rather than exact predictions."""

import logging
import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, spark_partition_id, when

from shelfcast.forecasting import evaluation, forest, lagged
from shelfcast.forecasting.accuracy import (
    METHODS,
    History,
    evaluate_forecast_accuracy,
    forecast_with_method,
)
from shelfcast.forecasting.categories import fit_category_models
from shelfcast.forecasting.forest import (
    DemandModel,
    ForestSettings,
    MissingModelError,
    forecast_with_model,
    score_profiles,
)
from shelfcast.forecasting.horizon import FEATURES, feature_profiles, future_features
from shelfcast.forecasting.segments import demand_segments
from shelfcast.functions.dates import wall_clock_date
from shelfcast.plans.forecast import plan_orders_by_best_method
from shelfcast.series.calendar import Calendar
from tests.support import (
    assert_same_rows,
    click,
    day,
    make_dataframe,
    product,
    collect_rows,
    sale,
)

EXAMPLE_SCHEMA = (
    "activity_date date, product_id string, views bigint, cart_adds bigint, popularity int, "
    "units_sold bigint"
)


def rank_correlation(left, right):
    return left.rank().corr(right.rank())


@pytest.fixture(scope="module")
def gold(shop):
    return shop.stored_gold


@pytest.fixture(scope="module")
def product_means(gold):
    return gold.toPandas().groupby("product_id")[[*FEATURES, "units_sold"]].mean()


@pytest.fixture(scope="module")
def model(gold):
    return DemandModel.fit(gold)


@pytest.fixture(scope="module")
def planted(spark):
    """Generate 20 days of data with units = 2 * cart adds, random views and constant popularity."""
    rng = np.random.default_rng(8)
    samples = enumerate(rng.integers(0, 8, (600, 2)).tolist())
    rows = [
        (day(n % 20), f"P{n}", views, carts, 50, 2 * carts)
        for n, (views, carts) in samples
    ]
    return make_dataframe(spark, rows + rows[:50], EXAMPLE_SCHEMA)


@pytest.fixture(scope="module")
def other_last_week(shop):
    """Return the shop's calendar with altered quantities and no clicks in the final week."""
    week = shop.activity_calendar.span.ending(7)
    quantity = when(week.holds(wall_clock_date("sale_date")), 99).otherwise(
        col("quantity")
    )
    clicks = shop.clicks.where(~week.holds(wall_clock_date("click_timestamp")))
    return Calendar.of_activity(
        shop.catalog, shop.sales.withColumn("quantity", quantity), clicks
    )


def test_future_feature_jitter_is_uniform_and_deterministic(gold, product_means):
    future_df = future_features(gold)
    future_pdf = future_df.toPandas()
    means = product_means.loc[future_pdf.product_id, FEATURES].to_numpy()
    values = future_pdf[FEATURES].to_numpy()
    assert not values[means == 0].any()
    factors = values[means > 0] / means[means > 0]
    bin_counts, _ = np.histogram(factors, bins=3, range=(0.85, 1.15))
    assert bin_counts.sum() == len(factors) == len(set(factors))
    assert bin_counts / len(factors) == pytest.approx([1 / 3] * 3, abs=0.03)
    assert_same_rows(future_features(gold.repartition(3)), future_df)


def test_any_null_feature_mean_falls_back_to_full_default_profile(spark):
    history = make_dataframe(spark, [(day(1), "A", 3, None, 70, 1)], EXAMPLE_SCHEMA)
    assert collect_rows(feature_profiles(history, history)) == [
        ("A", 1, 20.0, 5.0, 50.0, True)
    ]


def test_forecast_ranks_products_and_applies_target_stock_rule(
    gold, model, product_means
):
    forecast_pdf = forecast_with_model(model, gold).toPandas()
    assert set(
        forecast_pdf.groupby(list(forecast_pdf.columns[1:5]), dropna=False).size()
    ) == {7}
    assert forecast_pdf.predicted_units.between(
        0, gold.agg(F.max("units_sold")).first()[0]
    ).all()
    assert (
        forecast_pdf.target_stock == np.ceil(1.5 * forecast_pdf.predicted_units)
    ).all()
    predicted_means = forecast_pdf.groupby("product_id").predicted_units.mean()
    assert rank_correlation(predicted_means, product_means.units_sold) > 0.3


def test_training_fit_is_unbiased_and_partition_independent(gold, model):
    fit_df = evaluation.evaluate_training_fit(gold.repartition(7))
    fit_pdf = fit_df.toPandas()
    residuals = fit_pdf.units_sold - fit_pdf.fitted_units
    deviations = fit_pdf.units_sold - fit_pdf.units_sold.mean()
    assert fit_pdf.train_r2.unique() == pytest.approx(
        [1 - (residuals**2).sum() / (deviations**2).sum()]
    )
    assert fit_pdf.fitted_units.mean() == pytest.approx(
        fit_pdf.units_sold.mean(), rel=0.02
    )
    reference_df = model.score(gold.select(*FEATURES))
    assert set(collect_rows(fit_df.select(*FEATURES, "fitted_units"))) == set(
        collect_rows(reference_df)
    )


def test_model_learns_from_sparse_sales(spark):
    row_id = col("id")
    sparse_df = spark.range(200_000).select(
        lit(day(1)).alias("activity_date"),
        row_id.cast("string").alias("product_id"),
        (row_id % 2).alias("views"),
        lit(0).alias("cart_adds"),
        lit(50).alias("popularity"),
        ((row_id % 4000).isin(0, 1, 1001, 2001)).cast("long").alias("units_sold"),
    )
    model = DemandModel.fit(sparse_df, ForestSettings(trees=20))
    assert model.score(sparse_df).agg(avg("expected_units")).first()[
        0
    ] == pytest.approx(1e-3, 0.05)
    assert model.r2(sparse_df) > 0
    distinct_trees = {
        tree.toDebugString.partition("\n")[2] for tree in model.pipeline.stages[1].trees
    }
    assert len(distinct_trees) == 20


def test_constant_label_is_predicted_exactly_with_undefined_r2(planted):
    constant_df = planted.withColumn("units_sold", lit(3))
    model = DemandModel.fit(constant_df, ForestSettings(trees=7))
    assert {row.expected_units for row in model.score(constant_df).collect()} == {3.0}
    assert model.r2(constant_df) is None


def test_predictions_stay_within_label_range_on_tiny_dataset(spark):
    rows = [(day(1), "A", 1, 1, 50, 40), (day(1), "B", 2, 1, 50, 41)]
    history = make_dataframe(spark, rows, EXAMPLE_SCHEMA)
    scored_rows = DemandModel.fit(history).score(history).collect()
    assert all(40 <= row.expected_units <= 41 for row in scored_rows)


def test_save_and_load_preserves_scores(spark, shop, gold, model, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(MissingModelError, match="model"):
        DemandModel.load(spark, path)
    model.save(path)
    loaded_model = DemandModel.load(spark, path)
    assert loaded_model.features == FEATURES
    profiles = feature_profiles(shop.catalog, gold)
    scores = score_profiles(loaded_model, profiles).collect()
    assert sorted(scores) == sorted(score_profiles(model, profiles).collect())
    assert len({row.expected_units for row in scores if row.is_default}) == 1
    assert all(row.predicted_units == math.ceil(row.expected_units) for row in scores)


def test_load_uses_latest_complete_version_and_save_preserves_existing_files(
    spark, tmp_path
):
    def make_history(units):
        return make_dataframe(spark, [(day(1), "A", 1, 1, 50, units)], EXAMPLE_SCHEMA)

    def fit_and_save(units):
        DemandModel.fit(make_history(units), ForestSettings(trees=2)).save(
            str(tmp_path)
        )

    def load_and_predict():
        return (
            DemandModel.load(spark, str(tmp_path))
            .score(make_history(0))
            .first()
            .expected_units
        )

    (tmp_path / "notes.txt").touch()
    fit_and_save(4)
    # Simulate the partial output of an interrupted save.
    (tmp_path / "version=9" / "metadata").mkdir(parents=True)
    assert load_and_predict() == 4
    fit_and_save(7)
    assert load_and_predict() == 7
    names = {path.name for path in tmp_path.iterdir()}
    assert names == {"notes.txt", "version=1", "version=9", "version=10"}


def test_model_beats_mean_baseline_on_holdout_week(gold):
    (errors,) = evaluation.compute_fold_errors(
        evaluation.backtest(gold, folds=1)
    ).collect()
    assert errors.model_mae < 0.9 * errors.baseline_mae


def test_backtest_avoids_label_leakage_and_skips_folds_without_training_data(
    planted, caplog
):
    is_holdout = col("activity_date") > day(12)
    corrupted_df = planted.withColumn(
        "units_sold", when(is_holdout, 999).otherwise(col("units_sold"))
    )
    with caplog.at_level(logging.INFO, "shelfcast"):
        backtest_pdf = evaluation.run_and_log_backtest(corrupted_df).toPandas()
    assert backtest_pdf.groupby("fold").activity_date.min().to_dict() == {
        1: day(13),
        2: day(6),
    }
    assert (backtest_pdf.expected_units - 2 * backtest_pdf.cart_adds).abs().max() < 0.5
    assert backtest_pdf.baseline_units.max() < 14
    assert "Fold 2" in caplog.text


def test_tuning_selects_lowest_error_and_breaks_ties_by_smaller_forest(planted):
    trials = evaluation.tune_hyperparameters(
        planted, trees=(3, 5), depths=(1, 6)
    ).collect()
    assert len(trials) == 4
    (best_trial,) = (trial for trial in trials if trial.chosen)
    assert (best_trial.trees, best_trial.max_depth, best_trial.validation_mae) == (
        3,
        6,
        0,
    )
    assert best_trial.train_rows + best_trial.validation_rows == 650
    assert best_trial.baseline_mae > 3


def test_permutation_importance_finds_predictive_feature_and_is_partition_independent(
    planted,
):
    rows = evaluation.compute_permutation_importance(planted).collect()
    importance = {row.feature: row.importance for row in rows}
    assert importance["cart_adds"] > 3
    assert abs(importance["views"]) < 0.1
    assert importance["popularity"] == 0
    repartitioned_rows = evaluation.compute_permutation_importance(
        planted.repartition(5)
    ).collect()
    assert sorted(repartitioned_rows) == sorted(rows)


def test_category_models_recover_known_coefficient(planted):
    category = when(col("views") > 0, "X")
    (fit,) = fit_category_models(planted.withColumn("category", category)).collect()
    assert fit.cart_adds_coef == pytest.approx(2, abs=0.01)
    assert fit.popularity_coef == 0
    assert fit.train_r2 > 0.999


def test_lag_forecast_beats_seasonal_naive_without_leakage(shop, other_last_week):
    forecast_df = lagged.forecast_with_lags(shop.activity_calendar)
    forecast_pdf = forecast_df.toPandas()
    log_units = np.log1p(
        forecast_pdf[["units_sold", "naive_units", "expected_units"]].clip(lower=0)
    )
    rmsle = log_units.sub(log_units.units_sold, axis=0).pow(2).mean() ** 0.5
    assert rmsle.expected_units < 0.85 * rmsle.naive_units
    assert forecast_pdf.expected_units.min() >= 0

    daily_units = {
        row[:2]: row[2] for row in collect_rows(shop.activity_calendar.every_day())
    }
    holdout_days = shop.activity_calendar.span.ending(7).days()
    assert_same_rows(
        forecast_df.drop("expected_units"),
        [
            (p, d, n, daily_units[p, d - (day(7) - day(0))])
            for (p, d), n in daily_units.items()
            if d in holdout_days
        ],
    )
    perturbed_df = lagged.forecast_with_lags(other_last_week)
    assert_same_rows(perturbed_df.drop("units_sold"), forecast_df.drop("units_sold"))


def test_learned_stock_meets_90_percent_service_level_and_beats_flat_margin(
    shop, other_last_week
):
    stock_df = lagged.learned_stock(shop.activity_calendar)
    stock_pdf = stock_df.toPandas()

    def pinball_loss(units):
        shortfall = stock_pdf.week_units - units
        return np.maximum(0.9 * shortfall, -0.1 * shortfall).sum()

    assert 0.85 <= (stock_pdf.week_units <= stock_pdf.learned_stock).mean() <= 0.98
    assert pinball_loss(stock_pdf.learned_stock) < 0.8 * pinball_loss(
        stock_pdf.flat_stock
    )
    perturbed_df = lagged.learned_stock(other_last_week)
    assert_same_rows(perturbed_df.drop("week_units"), stock_df.drop("week_units"))


@pytest.mark.parametrize(("days", "products"), [(41, 0), (42, 1)])
def test_lag_models_require_six_weeks_of_history(make_shop, days, products):
    sales = [sale("A", 1, -3), sale("A", days, None)]
    calendar = make_shop(catalog=[product("A")], sales=sales).activity_calendar
    assert len(lagged.forecast_with_lags(calendar).collect()) == 7 * products
    assert len(lagged.learned_stock(calendar).collect()) == products


def test_lag_training_includes_leading_partial_week(make_shop):
    def run_forecast(first_day_units):
        rng = np.random.default_rng(9)
        sales = [
            sale(product_id, day_number, rng.integers(9))
            for product_id in "ABCDEFGH"
            for day_number in range(2, 46)
        ]
        sales.append(sale("A", 1, first_day_units))
        shop = make_shop(catalog=map(product, "ABCDEFGH"), sales=sales)
        return sorted(collect_rows(lagged.forecast_with_lags(shop.activity_calendar)))

    assert run_forecast(1) != run_forecast(500)


def test_segments_converge_with_low_within_cluster_variance(shop):
    segments_pdf = demand_segments(shop.activity_calendar).toPandas()
    features = segments_pdf[["log_units", "log_views", "cart_share"]]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, np.newaxis] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum() < 0.3 * (standardized**2).to_numpy().sum()
    )


def test_identical_products_share_one_segment(make_shop):
    shop = make_shop(
        catalog=map(product, "AAB"), sales=[sale("A", 1, -1), sale("UNLISTED", 1)]
    )
    assert_same_rows(
        demand_segments(shop.activity_calendar), [(p, 0, 0, 0, 0) for p in "AB"]
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(make_shop):
    shop = make_shop(catalog=map(product, "ABC"), sales=[sale("A", 1)])
    rows = demand_segments(shop.activity_calendar).collect()
    segment_by_product = {row.product_id: row.segment for row in rows}
    assert segment_by_product["A"] != segment_by_product["B"] == segment_by_product["C"]


def test_accuracy_of_all_methods_when_steady_demand_doubles(make_shop):
    sales = [
        sale("A", day_number, 2 if day_number <= 21 else 4)
        for day_number in range(1, 29)
    ]
    catalog = [product("A"), product("A", price="11"), product("IDLE"), product(None)]
    shop = make_shop(
        catalog=catalog, sales=[*sales, sale("A", None), sale("UNLISTED", 28)]
    )
    methods = ["forest", "baseline", "smoothed", "intermittent", "last_week"]
    expected = [
        (method, 28, 14.0, 50.0, 21, 7, 0, method == "forest") for method in methods
    ]
    assert_same_rows(evaluate_forecast_accuracy(History.of(shop.silver)), expected)


def test_gap_before_holdout_week_does_not_shift_forecasts(make_shop):
    sales = [
        sale("A", day_number, 2)
        for day_number in range(1, 50)
        if day_number not in (40, 41, 42)
    ]
    accuracy_df = evaluate_forecast_accuracy(
        History.of(make_shop(catalog=[product("A")], sales=sales).silver)
    )
    units_by_method = {row.method: row.expected_units for row in accuracy_df.collect()}
    assert set(units_by_method) == set(METHODS)
    assert (
        units_by_method["forest"],
        units_by_method["baseline"],
        units_by_method["last_week"],
    ) == (14, 14, 8)


def test_every_method_forecasts_week_after_history_ends(make_shop):
    sales = [
        sale(product_id, day_number, units)
        for day_number in range(1, 46)
        for product_id, units in [("A", 2), ("B", -1)]
    ]
    # Product ID is not a feature, so the forest needs views to identify which product sells.
    views = [click("A", day_number) for day_number in range(1, 46)]
    history = History.of(
        make_shop(catalog=map(product, "AB"), sales=sales, clicks=views).silver
    )
    for method in METHODS:
        forecast_pdf = forecast_with_method(history, method).toPandas()
        assert sorted(forecast_pdf.forecast_date) == sorted(
            [day(day_number) for day_number in range(46, 53)] * 2
        )
        weekly_units = forecast_pdf.groupby("product_id").predicted_units.sum()
        # The lag regression may predict slightly above an integer, which is then rounded up.
        tolerance = 7 * (method == "lag")
        assert (
            14 <= weekly_units.A <= 14 + tolerance and 0 <= weekly_units.B <= tolerance
        ), method


@pytest.mark.parametrize(
    ("days", "method", "units"), [(28, "last_week", 7 * 9), (5, "baseline", 5 * 1)]
)
def test_order_plan_uses_best_backtest_method(
    spark, make_shop, warehouse, days, method, units
):
    sales = [
        sale("A", day_number, 1 if day_number <= 14 else 8 if day_number <= 21 else 9)
        for day_number in range(1, days + 1)
    ]
    catalog = [product("A"), product("A", price="11"), product("A", price=None)]
    orders_df = plan_orders_by_best_method(
        make_shop(catalog=catalog, sales=sales).silver, warehouse
    )
    actual_df = orders_df.select("unit_price", "method", "predicted_units")
    assert_same_rows(actual_df, [(10.0, method, units), (11.0, method, units)])
    published_df = spark.read.parquet(warehouse.forecast_path)
    assert tuple(published_df.agg(count("*"), F.sum("predicted_units")).first()) == (
        21,
        3 * units,
    )


@pytest.fixture
def fitting_threads(monkeypatch):
    """Record the IDs of threads that fit forests, with a budget of 100 training rows per core."""
    thread_ids = set()
    original_fit = DemandModel.fit_prepared

    def fit_spy(examples, settings):
        thread_ids.add(threading.get_ident())
        return original_fit(examples, settings)

    monkeypatch.setattr(forest, "_FITTED_ROWS_PER_CORE", 100)
    monkeypatch.setattr(DemandModel, "fit_prepared", staticmethod(fit_spy))
    return thread_ids


def test_tuning_fits_large_forests_sequentially(planted, fitting_threads):
    assert (
        evaluation.tune_hyperparameters(planted, trees=(2, 3), depths=(1,)).count() == 2
    )
    assert len(fitting_threads) == 1


def test_backtest_fits_large_folds_sequentially(planted, fitting_threads):
    assert evaluation.backtest(planted, folds=2).select("fold").distinct().count() == 2
    assert len(fitting_threads) == 1


def test_history_reads_sales_and_clicks_only_once(make_shop, monkeypatch):
    sales = [sale("A", day_number, 2) for day_number in range(1, 15)]
    shop = make_shop(catalog=[product("A")], sales=sales, clicks=[click("A", 1)])
    history = History.of(shop.silver)
    monkeypatch.setattr("shelfcast.forecasting.accuracy.materialize", lambda df: df)
    source_files = {*shop.sales.inputFiles(), *shop.clicks.inputFiles()}
    for training_history in (history, history.before(history.calendar.span.ending(7))):
        assert source_files.isdisjoint(training_history.gold.inputFiles())
    assert_same_rows(history.gold, shop.gold)


def test_lag_examples_cover_inactive_weeks_without_densifying_calendar(
    make_shop, monkeypatch
):
    monkeypatch.setattr(
        Calendar, "every_day", lambda _: pytest.fail("expanded every day")
    )
    sales = [sale("A", 1, 3), sale("A", 38, 4), sale("A", 45, 5), sale("UNLISTED", 45)]
    calendar = make_shop(
        catalog=map(product, ["A", "IDLE"]), sales=sales
    ).activity_calendar
    expected = [
        (
            product_id,
            day(day_number),
            *((5, 4) if (product_id, day_number) == ("A", 45) else (0, 0)),
        )
        for product_id in ("A", "IDLE")
        for day_number in range(39, 46)
    ]
    assert_same_rows(
        lagged.forecast_with_lags(calendar).drop("expected_units"), expected
    )


def test_future_features_are_partitioned_across_all_cores(spark, gold):
    partition_ids = (
        future_features(gold).withColumn("task", spark_partition_id()).toPandas().task
    )
    assert partition_ids.nunique() == spark.sparkContext.defaultParallelism
