import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.series.history import detect_demand_spikes
from shelfcast.series.lost_sales import estimate_lost_sales
from shelfcast.series.smoothing import smoothed_forecast, compute_smoothing_weights
from shelfcast.series.stock_policy import margin_backtest, service_level_stock
from tests.support import assert_same_rows, click, day, product, sale


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-5, 500), min_size=7, max_size=80),
    st.floats(0, 1),
    st.floats(0, 1),
)
def test_smoothing_weights_match_recursive_formula(units, alpha, gamma):
    level = sum(units[:7]) / 7
    seasonals = [units_sold - level for units_sold in units[:7]]
    for i, units_sold in enumerate(units[7:]):
        seasonal = seasonals[i % 7]
        level = alpha * (units_sold - seasonal) + (1 - alpha) * level
        seasonals[i % 7] = gamma * (units_sold - level) + (1 - gamma) * seasonal
    actual = np.array(units) @ compute_smoothing_weights(len(units), alpha, gamma)
    assert actual == pytest.approx([*seasonals, level], abs=1e-9)


def test_calendar_shorter_than_one_week_yields_no_forecast_or_stock_policy(make_shop):
    calendar = make_shop(
        catalog=[product("A")], sales=[sale("A", 1), sale("A", 6)]
    ).sales_calendar
    for transform in (smoothed_forecast, service_level_stock, margin_backtest):
        assert transform(calendar).isEmpty()


def test_spike_must_strictly_exceed_three_standard_deviations(make_shop):
    # These 28 days have a mean of 3 and a standard deviation of exactly 2.
    history = [0] * 6 + [6] * 6 + [3] * 16
    series = {"ON": [*history, 9], "ABOVE": [*history, 10], "FLAT": [0] * 28 + [5]}
    shop = make_shop(
        catalog=[product(product_id) for product_id in series],
        sales=[
            sale(product_id, day_num, units)
            for product_id, daily_units in series.items()
            for day_num, units in enumerate(daily_units, 1)
        ],
    )
    assert_same_rows(
        detect_demand_spikes(shop.sales_calendar),
        [("ABOVE", day(29), 10, 3.0, 2.0, 3.5), ("FLAT", day(29), 5, 0.0, 0.0, None)],
    )


def test_lost_sales_estimate_approximates_held_out_sales(make_shop):
    rng = random.Random(6)
    sales, clicks, held_out_units = [], [], 0
    for product_id, conversion in {
        "OUT": 0.2,
        "STEADY": 0.2,
        "HIDDEN": 0.2,
        "SLOW": 0.005,
    }.items():
        for day_num in range(1, 71):
            in_gap = 31 <= day_num <= 40
            for _ in range(2 if product_id == "HIDDEN" and in_gap else 40):
                clicks.append(click(product_id, day_num))
                if rng.random() >= conversion:
                    continue
                if product_id == "OUT" and in_gap:
                    held_out_units += 2
                elif not (product_id == "HIDDEN" and in_gap):
                    sales.append(sale(product_id, day_num, 2, "20"))
    product_ids = ["OUT", "OUT", "STEADY", "HIDDEN", "SLOW", "UNSEEN", None]
    edge_case_sales = [
        sale("OUT", None),
        sale("UNSEEN", 1),
        sale("UNSEEN", 60, -1),
        sale(None, 35),
    ]
    shop = make_shop(
        catalog=map(product, product_ids), sales=sales + edge_case_sales, clicks=clicks
    )

    actual = estimate_lost_sales(shop.activity_calendar).collect()
    stockouts = {
        (row.product_id, row.stockout_start, row.stockout_end) for row in actual
    }
    assert stockouts == {("OUT", day(31), day(40))}
    assert sum(row.lost_units for row in actual) == pytest.approx(
        held_out_units, rel=0.25
    )
    assert all(
        abs(float(row.lost_revenue) - 10 * row.lost_units) < 0.01 for row in actual
    )
