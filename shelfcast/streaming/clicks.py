"""Streaming jobs on the click feed. All drop clicks that have no timestamp or arrive too late."""

from copy import copy
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    current_timestamp,
    date_sub,
    explode,
    expr,
    lag,
    lit,
    session_window,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.dates import (
    SECONDS_PER_HOUR,
    DateRange,
    wall_clock_date,
    floor_to_interval,
    from_wall_seconds,
)
from shelfcast.functions.measures import (
    is_cart_add,
    is_view,
    sum_measures,
    traffic_counts,
)
from shelfcast.functions.nulls import all_not_null
from shelfcast.silver.products import product_categories
from shelfcast.sources import folders
from shelfcast.sources.feeds import CLICKS
from shelfcast.sources.scratch import Scratch
from shelfcast.sources.tables import BatchTable, PartitionedTable, read_table_or_empty
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.lateness import (
    MAX_ARRIVAL_DELAY_DAYS,
    get_on_time_clicks,
    to_wall_clock_time,
    with_event_time,
)


class HourlyTraffic(StreamJob):
    """Counts views and cart adds per category and wall-clock hour.

    Counts are additive, so each batch appends partial counts and the query is stateless. Batches
    are pre-aggregated by product before the catalog join, so the catalog can be of any size.
    """

    feeds = (CLICKS,)

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame) -> None:
        super().__init__(spark, folder)
        self._categories = product_categories(catalog)
        self._counts = BatchTable(
            spark,
            f"{folder}/counts",
            "category string, hour_start timestamp_ntz, views bigint, cart_adds bigint",
        )

    def read(self) -> DataFrame:
        """Return one row per category and hour. Uncategorized products are grouped under null."""
        return self._sum(self._counts.read())

    def _writer(self, clicks: DataFrame) -> DataStreamWriter:
        hour = from_wall_seconds(
            floor_to_interval(col("second"), SECONDS_PER_HOUR)
        ).alias("hour_start")
        traffic = get_on_time_clicks(clicks).filter(is_view() | is_cart_add())
        return traffic.select(
            "product_id", "action_type", hour
        ).writeStream.foreachBatch(self._add)

    def _add(self, traffic: DataFrame, batch_id: int) -> None:
        product_counts = traffic.groupBy("product_id", "hour_start").agg(
            *traffic_counts()
        )
        self._counts.append(
            self._sum(product_counts.join(self._categories, "product_id", "left")),
            batch_id,
        )

    @staticmethod
    def _sum(counts: DataFrame) -> DataFrame:
        return counts.groupBy("category", "hour_start").agg(
            *sum_measures("views", "cart_adds")
        )


class ClickDedup(StreamJob):
    """Deduplicates clicks, appending each one once with its earliest arrival date.

    Uses an aggregation instead of ``dropDuplicates``, which would keep an arbitrary duplicate
    within a batch and shuffle all duplicates of a click to a single task.

    Most clicks in a backlog are finalized: any duplicate arriving after the backlog would be too
    late. These are deduplicated within the batch and against the table, so only the remaining
    clicks are kept in the state store.
    """

    feeds = (CLICKS,)
    replay_rows_per_core = 5_000_000

    _CLICK = ("session_id", "click_timestamp", "action_type", "user_id", "product_id")
    _backlog = DateRange()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._clicks = BatchTable(
            spark,
            f"{folder}/clicks",
            "session_id string, click_timestamp timestamp_ntz, action_type string, "
            "user_id string, product_id string, first_landed_on date",
        )

    def read(self) -> DataFrame:
        """Return the deduplicated clicks."""
        return self._clicks.read()

    def for_backlog(self, arrival_dates: DateRange) -> "ClickDedup":
        job = copy(self)
        job._backlog = arrival_dates
        return job

    def _writer(self, clicks: DataFrame) -> DataStreamWriter:
        cutoff_date, write_batch = "", self._clicks.append
        if len(self._backlog) > 1:
            cutoff_date = (
                self._backlog.last - timedelta(MAX_ARRIVAL_DELAY_DAYS)
            ).isoformat()
            write_batch = self._append_unseen
        # Timestamp strings start with an ISO date, so the clicks can be split before parsing.
        # Keep both branches even if one is empty, since a checkpoint fixes the number of sources.
        is_finalized = col("click_time") < cutoff_date
        finalized_clicks = get_on_time_clicks(clicks.filter(is_finalized)).select(
            *self._CLICK, "landed_on"
        )
        combined_clicks = self._first_seen(
            get_on_time_clicks(clicks.filter(~is_finalized))
        ).union(finalized_clicks)
        return combined_clicks.writeStream.outputMode("update").foreachBatch(
            write_batch
        )

    def _append_unseen(self, clicks: DataFrame, batch_id: int) -> None:
        min_timestamp = date_sub(self._backlog.start, MAX_ARRIVAL_DELAY_DAYS).cast(
            "timestamp_ntz"
        )
        existing_clicks = self._clicks.read(range(batch_id)).filter(
            col("click_timestamp") >= min_timestamp
        )
        new_clicks = (
            clicks.withColumn("is_new", lit(True))
            .unionByName(existing_clicks.withColumn("is_new", lit(False)))
            .groupBy(*self._CLICK)
            .agg(
                F.min("first_landed_on").alias("first_landed_on"),
                F.min("is_new").alias("is_new"),
            )
            .filter("is_new")
        )
        self._clicks.append(new_clicks, batch_id)

    def _first_seen(self, on_time_clicks: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
        timestamped_clicks = with_event_time(on_time_clicks, col("second")).withColumn(
            "batch_time", current_timestamp()
        )
        first_seen = (
            timestamped_clicks.groupBy(
                "session_id", "event_time", "action_type", "user_id", "product_id"
            )
            .agg(
                F.min("landed_on").alias("first_landed_on"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
            .withColumn("click_timestamp", to_wall_clock_time(col("event_time")))
        )
        return first_seen.select(*self._CLICK, "first_landed_on")


class UserVisits(StreamJob):
    """Sessionizes each identified user's clicks into visits that end after an inactivity gap.

    A visit stays in the state store until no late click can extend it, and is then written out.
    """

    feeds = (CLICKS,)

    _SCHEMA = (
        "user_id string, session_window struct<start: timestamp, end: timestamp>, "
        "click_count bigint, views bigint, cart_adds bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, idle_minutes: int = 30
    ) -> None:
        super().__init__(spark, folder)
        self._path = f"{folder}/visits"
        self._gap = f"{idle_minutes} minutes"

    def read(self) -> DataFrame:
        """Return closed visits from the table and open visits from the state store."""
        visits = read_table_or_empty(self.spark, self._path, self._SCHEMA)
        if folders.list_names(self.spark, f"{self.checkpoint}/commits"):
            state = self.spark.read.format("statestore").load(self.checkpoint)
            open_visits = state.select(col("value").cast(visits.schema)).select(
                "value.*"
            )
            visits = visits.union(open_visits)
        last_click_time = to_wall_clock_time(col("session_window.end")) - expr(
            f"INTERVAL {self._gap}"
        )
        return visits.select(
            "user_id",
            to_wall_clock_time(col("session_window.start")).alias("visit_start"),
            last_click_time.alias("visit_end"),
            "click_count",
            "views",
            "cart_adds",
        )

    def _writer(self, clicks: DataFrame) -> DataStreamWriter:
        user_clicks = get_on_time_clicks(clicks).filter(all_not_null("user_id"))
        visits = (
            with_event_time(user_clicks, col("second"))
            .groupBy("user_id", session_window("event_time", self._gap))
            .agg(count("*").alias("click_count"), *traffic_counts())
        )
        return visits.writeStream.format("parquet").option("path", self._path)


class ViewToCart(StreamJob):
    """Matches each view to the next cart add for its product and session within ``max_seconds``.

    A stream-stream join would pair every view with every cart add, and delay unmatched views
    for days. Instead, the output table is the only state: each daily partition holds its views
    and their candidate cart adds, the latter as rows with a null ``view_time``. Each batch is
    merged into the affected partitions, whose views are then rematched in one sorted pass.
    """

    feeds = (CLICKS,)
    replay_rows_per_core = 5_000_000

    def __init__(
        self, spark: SparkSession, folder: str, max_seconds: int = 600
    ) -> None:
        if not 0 < 2 * max_seconds <= SECONDS_PER_HOUR:
            raise ValueError("max_seconds must be between one second and half an hour")
        super().__init__(spark, folder)
        self._reach = lit(timedelta(seconds=max_seconds))
        self._views = PartitionedTable(
            spark,
            f"{folder}/views",
            "session_id string, product_id string, view_time timestamp_ntz, "
            "cart_time timestamp_ntz, view_day date",
            partition_by="view_day",
        )

    def read(self) -> DataFrame:
        """Return each distinct view with its ``cart_time``, which is null for unmatched views."""
        return self._views.read().filter(all_not_null("view_time")).drop("view_day")

    def _writer(self, clicks: DataFrame) -> DataStreamWriter:
        click_time = col("click_timestamp")
        # A cart add just after midnight may match views from the previous day.
        earliest_view_time = when(is_view(), click_time).otherwise(
            click_time - self._reach
        )
        view_days = array_distinct(
            array(wall_clock_date("click_timestamp"), earliest_view_time.cast("date"))
        )
        events = (
            get_on_time_clicks(clicks)
            .filter(is_view() | is_cart_add())
            .filter(all_not_null("session_id", "product_id"))
            .select(
                "session_id",
                "product_id",
                when(is_view(), click_time).alias("view_time"),
                when(is_cart_add(), click_time).alias("cart_time"),
                explode(view_days).alias("view_day"),
            )
        )
        return events.writeStream.foreachBatch(self._add)

    def _add(self, events: DataFrame, _batch_id: int) -> None:
        with Scratch("zstd") as scratch:
            new_events = scratch.store(events)
            affected_days = [
                day for (day,) in new_events.select("view_day").distinct().collect()
            ]
            if affected_days:
                combined_events = self._views.read_partitions(
                    affected_days
                ).unionByName(new_events)
                self._views.replace_partitions(
                    self._match(combined_events), affected_days
                )

    def _match(self, events: DataFrame) -> DataFrame:
        """Deduplicate views and cart adds, and set the matching ``cart_time`` on each view."""
        view_time = col("view_time")
        cart_time = col("cart_time")
        next_cart_time = col("next_cart")
        click_time = col("time")
        latest_first = Window.partitionBy(
            "session_id", "product_id", "view_day"
        ).orderBy(click_time.desc(), view_time.asc_nulls_first())
        lookahead_window = latest_first.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        same_time, same_action = (
            lag(c).over(latest_first).eqNullSafe(c) for c in (click_time, view_time)
        )
        return (
            events.withColumn("time", coalesce(view_time, cart_time))
            .withColumns(
                {
                    "next_cart": F.min(when(view_time.isNull(), cart_time)).over(
                        lookahead_window
                    ),
                    "is_copy": same_time & same_action,
                }
            )
            .filter(~col("is_copy"))
            .withColumn(
                "cart_time",
                when(next_cart_time <= click_time + self._reach, next_cart_time),
            )
        )
