"""Streaming jobs that keep actual and estimated demand up to date."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.forecasting.forest import DemandModel
from shelfcast.functions.dates import DateRange
from shelfcast.functions.nulls import all_not_null
from shelfcast.gold.demand import (
    DEFAULT_POPULARITY,
    PRODUCT_DAY_KEYS,
    daily_clicks,
    select_trend_readings,
)
from shelfcast.gold.incremental import IncrementalGold
from shelfcast.silver.cleaning import CLEANERS, SilverTables, clean_clicks_during
from shelfcast.sources.feeds import CLICKS, SALES, TRENDS
from shelfcast.sources.scratch import cached
from shelfcast.sources.tables import PartitionedTable
from shelfcast.streaming.job import StreamJob


class LiveGold(StreamJob):
    """Merges the sales, trend and click streams into Gold. Late rows are always accepted.

    The three streams form one query, so Gold has a single writer and one checkpoint tracks the
    offsets of all three.
    """

    feeds = (SALES, TRENDS, CLICKS)

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame) -> None:
        super().__init__(spark, folder)
        self._catalog = catalog
        self._gold = IncrementalGold(spark, folder)

    def read(self) -> DataFrame:
        """Return the current Gold rows."""
        return self._gold.read()

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        unused_columns = ("order_id", "keyword", "session_id", "user_id", "landed_on")
        # Wrap each row in a struct named after its feed; the union leaves the other two null.
        wrapped_streams = (
            CLEANERS[feed](stream)
            .drop(*unused_columns)
            .select(struct("*").alias(feed.name))
            for feed, stream in zip(self.feeds, streams, strict=True)
        )
        combined_stream = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), wrapped_streams
        )
        return combined_stream.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            tables = {
                feed.name: batch_df.filter(all_not_null(feed.name)).select(
                    f"{feed.name}.*"
                )
                for feed in self.feeds
            }
            self._gold.merge(
                SilverTables(self._catalog, **tables), f"stream-{batch_id}"
            )


class DemandNowcast(StreamJob):
    """Estimates each product's daily units in ``nowcast_range`` from the clicks received so far.

    The state holds two counts per product and day. Whenever they change, that product-day is
    rescored by a model that was trained before the stream started.
    """

    feeds = (CLICKS,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: DemandModel,
        catalog: DataFrame,
        trends: DataFrame,
        nowcast_range: DateRange,
    ) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._categories = catalog.select("product_id", "category").distinct()
        self._readings = (
            select_trend_readings(trends)
            .filter(nowcast_range.holds(col("activity_date")))
            .groupBy("category", "activity_date")
            .agg(F.max("popularity").alias("popularity"))
        )
        self._live = nowcast_range
        self._estimates = PartitionedTable(
            spark,
            f"{folder}/estimates",
            "activity_date date, product_id string, views bigint, cart_adds bigint, "
            "popularity int, expected_units double",
            partition_by="activity_date",
        )

    def read(self) -> DataFrame:
        """Return one row per catalog product and nowcast day with at least one click."""
        return self._estimates.read()

    def _writer(self, clicks: DataFrame) -> DataStreamWriter:
        clicks_in_range = clean_clicks_during(clicks, self._live).filter(
            all_not_null("product_id")
        )
        counts = daily_clicks(clicks_in_range).withColumnRenamed(
            "click_day", "activity_date"
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._estimate)

    def _estimate(self, counts: DataFrame, _batch_id: int) -> None:
        popularity = coalesce(F.max("popularity"), lit(DEFAULT_POPULARITY))
        with cached(counts):
            features = (
                counts.join(self._categories, "product_id")
                .join(self._readings, ["category", "activity_date"], "left")
                .groupBy(*counts.columns)
                .agg(popularity.alias("popularity"))
            )
            self._estimates.merge(
                self._model.score(features), counts.select(*PRODUCT_DAY_KEYS)
            )
