"""Dashboard reports built from the stored tables, tolerating missing tables."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from shelfcast.forecasting.horizon import FORECAST_SCHEMA
from shelfcast.functions.measures import money_total
from shelfcast.gold.storage import get_gold_table
from shelfcast.reports import dashboard
from shelfcast.sources.tables import read_table_or_empty, replace_table

log = logging.getLogger(__name__)

# Maps each report to the expression summed for its control total.
_CONTROL_TOTALS = {
    "kpi_summary": "revenue",
    "revenue_by_day": "revenue",
    "revenue_by_category": "revenue",
    "forecast_by_day": "IF(category IS NULL, predicted_units, 0)",
    "order_matrix": "predicted_units",
}


@dataclass(frozen=True)
class Dashboard:
    """The five reports by name. ``suppressed`` reports are empty, and ``notice`` gives the reason."""

    reports: dict[str, DataFrame]
    suppressed: tuple[str, ...] = ()
    notice: str | None = None

    def publish(self, folder: str) -> None:
        """Overwrite every report's table, even if suppressed, so that no stale report remains."""
        for name, report in self.reports.items():
            replace_table(report, f"{folder}/{name}")

    def control_totals(self) -> DataFrame:
        """Return the ``row_count`` and ``total`` of each ``report``."""
        summaries = (
            report.agg(
                lit(name).alias("report"),
                count("*").alias("row_count"),
                money_total(expr(_CONTROL_TOTALS[name])).alias("total"),
            )
            for name, report in self.reports.items()
        )
        return reduce(DataFrame.union, summaries)


def build_dashboard(
    spark: SparkSession, gold_path: str, forecast_path: str, category: str | None = None
) -> Dashboard:
    """Build the dashboard, optionally filtering the forecast reports to one category.

    A missing table is treated as empty. Empty Gold suppresses all reports; an empty forecast
    suppresses only the two forecast reports.
    """
    gold = get_gold_table(spark, gold_path).read()
    forecast = read_table_or_empty(spark, forecast_path, FORECAST_SCHEMA)
    forecast_reports = {
        "forecast_by_day": dashboard.forecast_by_day(forecast, category),
        "order_matrix": dashboard.order_matrix(forecast, category),
    }
    reports = {
        "kpi_summary": dashboard.kpi_summary(gold),
        "revenue_by_day": dashboard.revenue_by_day(gold),
        "revenue_by_category": dashboard.revenue_by_category(gold),
        **forecast_reports,
    }

    def suppress_reports(names: Collection[str], notice: str) -> Dashboard:
        log.warning(notice)
        empty_reports = {name: reports[name].limit(0) for name in names}
        return Dashboard(reports | empty_reports, tuple(names), notice)

    if gold.isEmpty():
        return suppress_reports(reports, f"Gold is missing or empty at {gold_path}")
    if forecast.isEmpty():
        return suppress_reports(
            forecast_reports, f"The forecast is missing or empty at {forecast_path}"
        )
    return Dashboard(reports)
