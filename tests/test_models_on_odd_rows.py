"""Test that model query outputs, excluding estimates, match their SQL on edge-case data."""

import math

import numpy as np
import pytest

from shelfcast.registry import get_named_queries
from shelfcast.sql_definitions import prepend_definitions
from tests.odd_rows import NUM_DAYS
from tests.support import assert_same_rows, day, run_sql

QUERIES = get_named_queries()

_TRAINING_COLUMNS = (
    "activity_date, product_id, views, cart_adds, popularity, units_sold"
)
_FORECAST_HORIZON_SQL = """-- uses: baseline_forecast
    SELECT forecast_date, product_id, product_name, category, unit_price FROM baseline_forecast"""

DETERMINISTIC_QUERIES = {
    "demand_forecast": _FORECAST_HORIZON_SQL,
    "future_features": _FORECAST_HORIZON_SQL,
    "demand_model_fit": f"""-- uses: daily_demand
        SELECT {_TRAINING_COLUMNS} FROM daily_demand""",
    "demand_model_backtest": f"""-- uses: daily_demand
        SELECT fold, {_TRAINING_COLUMNS},
            avg(units_sold) OVER (ORDER BY fold RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
                AS baseline_units
        FROM (
            SELECT *, (max(activity_date) OVER () - activity_date) // 7 + 1 AS fold
            FROM daily_demand
        )
        QUALIFY fold <= 3""",
    "score_saved_model": """-- uses: feature_profiles
        SELECT product_id, is_default FROM feature_profiles""",
    "lag_demand_forecast": f"""-- uses: demand_lag_features
        SELECT product_id, activity_date AS forecast_date, units_sold, units_lag_7 AS naive_units
        FROM demand_lag_features WHERE activity_date > '{day(NUM_DAYS - 7)}'""",
    "learned_safety_stock": f"""-- uses: demand_lag_features
        SELECT product_id, sum(units_sold) AS week_units,
            greatest(ceil(1.5 * sum(units_lag_7)), 0) AS flat_stock
        FROM demand_lag_features WHERE activity_date > '{day(NUM_DAYS - 7)}' GROUP BY ALL""",
    "demand_segments": """-- uses: demand_calendar
        SELECT product_id, ln(1 + greatest(sum(units_sold), 0)) AS log_units,
            ln(1 + sum(views)) AS log_views,
            coalesce(sum(cart_adds) / nullif(sum(views + cart_adds), 0), 0) AS cart_share
        FROM demand_calendar GROUP BY ALL""",
}


@pytest.mark.parametrize("name", DETERMINISTIC_QUERIES)
def test_deterministic_columns_match_sql_and_estimates_are_finite(spark, odd_dir, name):
    actual = QUERIES[name](spark, odd_dir).toArrow()
    expected = run_sql(prepend_definitions(DETERMINISTIC_QUERIES[name]), odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(actual.select(expected.column_names), expected)
    for estimates in actual.drop(expected.column_names).columns:
        assert all(map(math.isfinite, estimates.to_pylist()))


def test_grid_search_runs_six_trials_and_selects_lowest_mae(spark, odd_dir):
    trials = QUERIES["demand_model_tuning"](spark, odd_dir).collect()
    assert sorted(trial[:2] for trial in trials) == [
        (n, d) for n in (20, 100) for d in (4, 8, 12)
    ]
    best_trial = min(trials, key=lambda trial: (trial.validation_mae, *trial[:2]))
    assert [trial for trial in trials if trial.chosen] == [best_trial]


def test_permutation_importance_equals_mae_increase_on_last_week(spark, odd_dir):
    actual = QUERIES["demand_feature_importance"](spark, odd_dir).collect()
    dates = run_sql(
        prepend_definitions(DETERMINISTIC_QUERIES["demand_model_fit"]), odd_dir
    )[0].to_pylist()
    num_holdout_rows = sum(
        (max(dates) - activity_date).days < 7 for activity_date in dates
    )
    assert sorted(row[:2] for row in actual) == [
        (feature, num_holdout_rows) for feature in ("cart_adds", "popularity", "views")
    ]
    assert all(
        row.importance == row.shuffled_mae - actual[0].base_mae for row in actual
    )


def test_category_models_minimise_ridge_loss(odd_shop):
    gold_pdf = odd_shop.gold.toPandas()
    fits = QUERIES["category_demand_models"](
        odd_shop.spark, odd_shop.data_dir
    ).collect()
    assert {
        fit.category: fit.train_rows for fit in fits
    } == gold_pdf.category.value_counts().to_dict()
    for fit in fits:
        category_pdf = gold_pdf[gold_pdf.category == fit.category].assign(one=1)
        # The L2 penalty equals three extra observations, each shrinking one coefficient towards 0.
        design_matrix = np.vstack(
            [category_pdf[["one", "views", "cart_adds", "popularity"]], np.eye(4)[1:]]
        )
        expected = np.linalg.lstsq(
            design_matrix, [*category_pdf.units_sold, 0, 0, 0], rcond=None
        )[0]
        assert list(fit[2:6]) == pytest.approx(expected, rel=1e-7, abs=1e-7)
