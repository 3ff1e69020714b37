"""Streaming jobs on the sales feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, unix_date, when
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.dates import DAYS_PER_WEEK, wall_clock_date, week_start
from shelfcast.functions.measures import money_total, safe_divide
from shelfcast.functions.nulls import all_not_null
from shelfcast.functions.stock import target_stock
from shelfcast.quality.gate import (
    amount_rules,
    build_gate_aggregates,
    with_typed_amount,
)
from shelfcast.silver.cleaning import SALES_SCHEMA, clean_sales, get_rejected_sales
from shelfcast.sources.feeds import SALES
from shelfcast.sources.tables import (
    BatchTable,
    PartitionedTable,
    read_table_or_empty,
    replace_table,
)
from shelfcast.streaming.job import StreamJob

_PRODUCT_WEEK_KEYS = ["product_id", "week_start"]


class SalesToSilver(StreamJob):
    """Appends valid sales to Silver and rejected sales to a quarantine table, each exactly once."""

    feeds = (SALES,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._silver = BatchTable(
            spark, f"{folder}/sales", f"{SALES_SCHEMA}, landed_on date"
        )
        self._rejected = BatchTable(
            spark, f"{folder}/quarantine", f"{SALES.schema}, reason string"
        )

    def read(self) -> DataFrame:
        """Return the valid sales, each with its ``landed_on``."""
        return self._silver.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected raw sales, each with its ``reason``."""
        return self._rejected.read()

    def _writer(self, sales: DataFrame) -> DataStreamWriter:
        return sales.writeStream.foreachBatch(self._store)

    def _store(self, raw_sales: DataFrame, batch_id: int) -> None:
        self._silver.append(clean_sales(raw_sales), batch_id)
        self._rejected.append(get_rejected_sales(raw_sales), batch_id)


class QualityMonitor(StreamJob):
    """Tracks data quality metrics per delivery, and alerts when too many rows are invalid."""

    feeds = (SALES,)

    _SCHEMA = (
        "landed_on date, checked_rows bigint, null_amounts bigint, non_positive_amounts bigint, "
        "valid_revenue decimal(20,2), rejected_share double, alert boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, alert_threshold_pct: int = 10
    ) -> None:
        super().__init__(spark, folder)
        self._path = f"{folder}/deliveries"
        self._alert_above_pct = alert_threshold_pct

    def read(self) -> DataFrame:
        """Return one row of metrics per ``landed_on``."""
        return read_table_or_empty(self.spark, self._path, self._SCHEMA)

    def _writer(self, sales: DataFrame) -> DataStreamWriter:
        amount = col("amount")
        checked_count = col("checked_rows")
        invalid_count = col("null_amounts") + col("non_positive_amounts")
        metrics = (
            with_typed_amount(sales)
            .groupBy("landed_on")
            .agg(
                *build_gate_aggregates(amount_rules()),
                money_total(when(amount > 0, amount)).alias("valid_revenue"),
            )
            .withColumn("rejected_share", safe_divide(invalid_count, checked_count))
            .withColumn(
                "alert", invalid_count * 100 > checked_count * self._alert_above_pct
            )
        )
        # With one row per arrival date, the whole table is cheaper to overwrite than to merge.
        return metrics.writeStream.outputMode("complete").foreachBatch(self._store)

    def _store(self, metrics: DataFrame, _batch_id: int) -> None:
        replace_table(metrics, self._path)


class StockAlerts(StreamJob):
    """Tracks the weeks in which a product's units exceeded the target from the previous week.

    Late sales are always accepted, so a state store could never evict anything. Instead, each
    batch's units are stored, and only the affected product-weeks and the week after each are
    recomputed. This may insert, update or delete an alert.
    """

    feeds = (SALES,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._units = BatchTable(
            spark,
            f"{folder}/units",
            "product_id string, week_start date, sale_date timestamp_ntz, units bigint",
        )
        self._alerts = PartitionedTable(
            spark,
            f"{folder}/alerts",
            "product_id string, week_start date, target_stock bigint, alert_time timestamp_ntz, "
            "units_at_alert bigint, week_units bigint",
            partition_by="week_start",
        )

    def read(self) -> DataFrame:
        """Return one row per product and week with an alert."""
        return self._alerts.read()

    def _writer(self, sales: DataFrame) -> DataStreamWriter:
        return sales.writeStream.foreachBatch(self._update)

    def _update(self, raw_sales: DataFrame, batch_id: int) -> None:
        units = sum_units_by_sale_time(clean_sales(raw_sales)).sortWithinPartitions(
            "week_start"
        )
        affected_keys = self._units.append(units, batch_id).select(*_PRODUCT_WEEK_KEYS)
        weeks = [
            week for (week,) in affected_keys.select("week_start").distinct().collect()
        ]
        # Filtering on literal weeks lets Parquet predicate pushdown skip the rest of the history.
        weeks_to_read = {
            week + timedelta(days)
            for week in weeks
            for days in (-DAYS_PER_WEEK, 0, DAYS_PER_WEEK)
        }
        history = (
            self._units.read()
            .filter(col("week_start").isin(weeks_to_read))
            .join(
                _shift_weeks(affected_keys, -DAYS_PER_WEEK, 0, DAYS_PER_WEEK),
                _PRODUCT_WEEK_KEYS,
                "left_semi",
            )
        )
        stale_keys = _shift_weeks(affected_keys, 0, DAYS_PER_WEEK)
        self._alerts.merge(
            stock_alerts(history).join(stale_keys, _PRODUCT_WEEK_KEYS, "left_semi"),
            stale_keys,
        )


def sum_units_by_sale_time(sales: DataFrame) -> DataFrame:
    """Sum positive quantities per product and sale time, skipping rows where either is null."""
    return (
        sales.filter(col("quantity") > 0)
        .filter(all_not_null("product_id", "sale_date"))
        .groupBy(
            "product_id",
            week_start(wall_clock_date("sale_date")).alias("week_start"),
            "sale_date",
        )
        .agg(F.sum("quantity").alias("units"))
    )


def stock_alerts(units: DataFrame) -> DataFrame:
    """For each product-week above its target, return when its cumulative units first exceeded it.

    Daily totals identify the day on which the target was exceeded. Only that day's sales are then
    sorted, so no window partition holds more than one row per second of a single day.
    """
    units_with_day = units.withColumn("day", wall_clock_date("sale_date"))
    product_window = Window.partitionBy("product_id").orderBy(unix_date("week_start"))
    week_window = Window.partitionBy(*_PRODUCT_WEEK_KEYS)
    target = col("target_stock")
    prior_units = col("earlier")
    alert_days = (
        units_with_day.groupBy(*_PRODUCT_WEEK_KEYS, "day")
        .agg(F.sum("units").alias("units"))
        .withColumns(
            {
                "target_stock": target_stock(
                    F.sum("units").over(
                        product_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
                    )
                ),
                "week_units": F.sum("units").over(product_window.rangeBetween(0, 0)),
                "earlier": F.sum("units").over(week_window.orderBy("day"))
                - col("units"),
            }
        )
        .filter((prior_units <= target) & (prior_units + col("units") > target))
        .drop("units")
    )
    return (
        units_with_day.join(alert_days, [*_PRODUCT_WEEK_KEYS, "day"])
        .groupBy(*alert_days.columns, "sale_date")
        .agg(F.sum("units").alias("units"))
        .withColumn(
            "so_far",
            prior_units + F.sum("units").over(week_window.orderBy("sale_date")),
        )
        .filter(col("so_far") > target)
        .groupBy(*_PRODUCT_WEEK_KEYS, "target_stock")
        .agg(
            F.min("sale_date").alias("alert_time"),
            F.min("so_far").alias("units_at_alert"),
            F.max("week_units").alias("week_units"),
        )
    )


def _shift_weeks(product_weeks: DataFrame, *day_offsets: int) -> DataFrame:
    weeks = array(*(date_add("week_start", offset) for offset in day_offsets))
    return product_weeks.withColumn("week_start", explode(weeks)).distinct()
