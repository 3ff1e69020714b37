"""Tests for how streaming jobs handle micro-batch boundaries, restarts and late-arriving data."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shelfcast.forecasting.evaluation import last_week, split_train_test
from shelfcast.forecasting.forest import DemandModel, ForestSettings
from shelfcast.sources.feeds import CLICKS
from shelfcast.sources.tables import BatchTable
from shelfcast.sql_definitions import prepend_definitions
from shelfcast.streaming.clicks import ClickDedup, UserVisits, ViewToCart
from shelfcast.streaming.demand import DemandNowcast
from shelfcast.streaming.queries import stream_demand_nowcast
from shelfcast.streaming.replay import replay
from shelfcast.streaming.sales import QualityMonitor, SalesToSilver, StockAlerts
from tests.support import (
    CART,
    make_arrow_table,
    assert_same_rows,
    click,
    day,
    make_dataframe,
    collect_rows,
    run_sql,
    sale,
)


def time(day_num, time_of_day):
    return datetime.fromisoformat(f"{day(day_num)}T{time_of_day}")


@pytest.fixture
def deliver(spark, tmp_path):
    """Write input rows, run a single-feed job from its checkpoint and return its last progress."""

    def run(job, *rows):
        (feed,) = job.feeds
        if rows:
            input_df = make_dataframe(spark, rows, feed.schema).coalesce(1)
            input_df.write.mode("append").parquet(f"{tmp_path}/inbox/{feed.name}")
        query = job.watch(f"{tmp_path}/inbox")
        query.awaitTermination()
        return query.lastProgress

    return run


def test_retry_of_partially_written_batch_is_idempotent(
    spark, tmp_path, deliver, monkeypatch
):
    job = SalesToSilver(spark, str(tmp_path))
    original_append = BatchTable.append

    def fail_on_quarantine(table, rows, batch):
        assert "quarantine" not in table.path
        return original_append(table, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="AssertionError"
    ):
        patch.setattr(BatchTable, "append", fail_on_quarantine)
        deliver(job, sale("A", 1), sale("A", 1), sale("A", 1, amount="NaN"))
    deliver(job, sale("B", None))
    assert sorted(row.product_id for row in job.read().collect()) == ["A", "A", "B"]
    assert collect_rows(job.quarantine()) == [
        (*sale("A", 1, amount="NaN"), "not_a_number")
    ]


def test_multi_batch_delivery_alerts_only_above_ten_percent_reject_rate(
    spark, tmp_path, deliver
):
    job = QualityMonitor(spark, str(tmp_path))
    deliver(job, sale("A", 1, amount=None), *[sale("A", 1)] * 8)
    assert job.read().first().alert
    deliver(job, sale("A", 1))
    assert_same_rows(job.read(), [(day(2), 10, 1, 0, 90, 0.1, False)])


def test_late_sales_update_and_retract_stock_alert(spark, tmp_path, deliver):
    job = StockAlerts(spark, str(tmp_path))
    deliver(job, sale("A", 1, 2), sale("A", 9, 3), sale("A", 10), sale("A", 10))
    assert collect_rows(job.read()) == [("A", day(8), 3, time(10, "12:00"), 5, 5)]
    deliver(job, sale("A", 8, landed=40))
    assert collect_rows(job.read()) == [("A", day(8), 3, time(9, "12:00"), 4, 6)]
    deliver(job, sale("A", 7, 2, landed=41))
    assert collect_rows(job.read()) == []


def test_dedup_retains_click_state_within_allowed_lateness(spark, tmp_path, deliver):
    job = ClickDedup(spark, str(tmp_path))
    deliver(job, click("A", 1, at="00:00:00", landed=2), click("FUTURE", 900, landed=4))
    deliver(
        job,
        click("A", 1, at="00:00:00", landed=4),
        click("B", 1, at="00:00:00", landed=4),
    )
    progress = deliver(job, click("A", 1, at="00:00:00", landed=9), click("C", 8))
    assert_same_rows(
        job.read().select("product_id", "first_landed_on"),
        [("A", day(2)), ("B", day(4)), ("C", day(9)), ("FUTURE", day(4))],
    )
    assert progress.stateOperators[0].numRowsTotal == 2


def test_backlog_is_processed_in_batches_with_bounded_state(spark, tmp_path):
    input_dir = tmp_path / "inbox" / CLICKS.name
    input_dir.mkdir(parents=True)
    for day_num in range(3, 63, 3):
        file = input_dir / f"{day_num}.parquet"
        clicks = [click(f"P{n % 50}", day_num) for n in range(60)]
        pq.write_table(make_arrow_table(clicks, CLICKS.schema), file)
        os.utime(
            file, (file.stat().st_atime, input_dir.parent.stat().st_mtime + day_num)
        )
    job = ClickDedup(spark, str(tmp_path))
    query = job.watch(str(input_dir.parent), batch_bytes=int(2.5 * file.stat().st_size))
    query.awaitTermination()
    states = [progress.stateOperators[0] for progress in query.recentProgress]
    assert job.read().count() == 1000
    assert len(states) >= 10 and max(state.numRowsTotal for state in states) <= 200
    assert any(name.startswith("rocksdb") for name in states[0].customMetrics)


def test_replay_limits_batch_size_and_preserves_arrival_order(
    spark, make_shop, tmp_path
):
    clicks = [
        click(f"P{n}", d, landed=d + n % 2) for d in (30, 1, 20, 10) for n in range(10)
    ]
    job = ClickDedup(spark, str(tmp_path))
    replay(
        job, make_shop(clicks=clicks), f"{tmp_path}/inbox", sittings=1, batch_rows=10
    )
    batch_counts_df = spark.read.parquet(f"{tmp_path}/clicks").groupBy("batch").count()
    assert [row["count"] for row in batch_counts_df.collect()] == [10] * 4


def test_late_click_merges_visits_and_expired_state_is_evicted(
    spark, tmp_path, deliver
):
    job = UserVisits(spark, str(tmp_path))
    deliver(job, click("A", 1, at="23:30:00"), click("A", 2, at="00:30:00"))
    assert job.read().count() == 2
    deliver(job, click("A", 2, CART, at="00:00:00", landed=5))
    merged_visit = ("U", time(1, "23:30"), time(2, "00:30"), 3, 2, 1)
    assert collect_rows(job.read()) == [merged_visit]
    progress = deliver(job, click("A", 9))
    assert_same_rows(
        job.read(), [merged_visit, ("U", time(9, "12:00"), time(9, "12:00"), 1, 1, 0)]
    )
    assert progress.stateOperators[0].numRowsTotal == 1


def test_views_match_cart_adds_regardless_of_arrival_order(spark, tmp_path, deliver):
    job = ViewToCart(spark, str(tmp_path))
    deliver(job, click("A", 1, at="23:55:00"), click("B", 1, CART, at="00:10:00"))
    assert collect_rows(job.read()) == [("S", "A", time(1, "23:55"), None)]
    late_clicks = [
        click("A", 2, CART, at="00:05:00", landed=4),
        click("B", 1, at="00:00:00", landed=4),
    ]
    deliver(job, *late_clicks)
    assert_same_rows(
        job.read().drop("session_id"),
        [
            ("A", time(1, "23:55"), time(2, "00:05")),
            ("B", time(1, "00:00"), time(1, "00:10")),
        ],
    )


def test_final_nowcast_matches_batch_scoring_of_final_counts(spark, shop, tmp_path):
    live_period = last_week(shop.stored_gold)
    model = DemandModel.fit(
        split_train_test(shop.stored_gold, live_period)[0], ForestSettings(trees=5)
    )
    # Use live days around the boundary between the two replay runs, so their clicks arrive in both.
    live_period = live_period.ending(7, days_back=60)
    job = DemandNowcast(
        spark, str(tmp_path), model, shop.catalog, shop.trends, live_period
    )
    features_sql = prepend_definitions(
        f"""-- uses: daily_clicks, clean_catalog, clean_trends
        SELECT click_day, product_id, views, cart_adds,
            coalesce(max(popularity_index), 50) AS popularity
        FROM daily_clicks JOIN clean_catalog USING (product_id)
        LEFT JOIN clean_trends ON associated_category = category AND collection_date = click_day
        WHERE click_day BETWEEN '{live_period.first}' AND '{live_period.last}'
        GROUP BY ALL
        """
    )
    expected_df = model.score(
        spark.createDataFrame(run_sql(features_sql, shop.data_dir))
    )
    assert_same_rows(
        replay(job, shop, f"{tmp_path}/inbox", sittings=2).read(), expected_df
    )


def test_nowcast_is_rank_correlated_with_last_week_sales(spark, shop):
    nowcast_df = stream_demand_nowcast(spark, shop.data_dir)
    joined_df = nowcast_df.join(
        shop.sales_calendar.daily, ["product_id", "activity_date"], "left"
    )
    ranks = joined_df.select("expected_units", "units_sold").fillna(0).toPandas().rank()
    assert ranks.expected_units.corr(ranks.units_sold) > 0.3


def test_backlog_replay_retains_state_only_for_recent_days(
    spark, make_shop, tmp_path, deliver
):
    future_dated_click = click("A", 20, landed=2)
    late_duplicate = click("A", 10, landed=13)
    clicks = [
        future_dated_click,
        late_duplicate,
        *(click("A", d) for d in (1, 1, 10, 20, 28, 30)),
    ]
    job = ClickDedup(spark, str(tmp_path))
    replay(
        job,
        make_shop(clicks=[*clicks, click("A", 5)]),
        f"{tmp_path}/inbox",
        batch_rows=5,
    )
    expected = [(time(d, "12:00"), day(d + 1)) for d in (1, 5, 10, 28, 30)]
    expected.append((time(20, "12:00"), day(2)))
    first_state_df = (
        spark.read.format("statestore").option("batchId", 0).load(job.checkpoint)
    )
    assert first_state_df.count() == 2
    deliver(job, click("A", 28, landed=31), click("A", 30, landed=33))
    assert_same_rows(job.read().select("click_timestamp", "first_landed_on"), expected)


def test_view_to_cart_is_stateless_and_deduplicates_views(spark, tmp_path, deliver):
    job = ViewToCart(spark, str(tmp_path))
    cart_adds = [
        click("A", 2, CART, at=t) for t in ("00:00:00", "00:00:00", "00:09:00")
    ]
    views = [
        click("A", 1, at=t, landed=3) for t in ("23:49:59", "23:50:00", "23:50:00")
    ]
    deliver(job, *cart_adds, click("A", 2, at="00:00:00"))
    progress = deliver(job, *views, click("A", 2, at="00:00:00"))
    midnight = time(2, "00:00")
    assert_same_rows(
        job.read().select("view_time", "cart_time"),
        [
            (time(1, "23:49:59"), None),
            (time(1, "23:50"), midnight),
            (midnight, midnight),
        ],
    )
    assert not progress.stateOperators


def test_catch_up_run_checkpoints_snapshots_without_changelogs(
    spark, tmp_path, deliver
):
    deliver(UserVisits(spark, str(tmp_path)), click("A", 1))
    suffixes = {file.suffix for file in (tmp_path / "checkpoint" / "state").rglob("*")}
    assert ".zip" in suffixes and ".changelog" not in suffixes
