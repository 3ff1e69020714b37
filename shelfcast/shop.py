"""A shop's data layers, derived lazily from its stored raw feeds."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import DateRange
from shelfcast.gold.demand import daily_demand
from shelfcast.series.calendar import Calendar
from shelfcast.silver.cleaning import (
    CLEANERS,
    SilverTables,
    clean_catalog,
    clean_clicks_during,
)
from shelfcast.silver.deliveries import get_delivery_dates
from shelfcast.sources.feeds import (
    CATALOG,
    CLICKS,
    SALES,
    TRENDS,
    Feed,
    read_catalog_updates,
    read_feed,
    read_stock_levels,
    read_supplier_orders,
)
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class Shop:
    """Data access for the ``queries`` modules, over a directory of one Parquet table per raw feed.

    The cleaned nightly feeds keep their ``landed_on`` column.
    """

    spark: SparkSession
    data_dir: str

    def raw(self, feed: Feed) -> DataFrame:
        """Read a raw feed as it was delivered."""
        return read_feed(self.spark, self.data_dir, feed)

    @cached_property
    def catalog(self) -> DataFrame:
        """The cleaned product catalog."""
        return self._clean(CATALOG)

    @cached_property
    def catalog_updates(self) -> DataFrame:
        """The cleaned incremental updates to the product catalog."""
        return clean_catalog(read_catalog_updates(self.spark, self.data_dir))

    @cached_property
    def sales(self) -> DataFrame:
        """The valid sales."""
        return self._clean(SALES)

    @cached_property
    def trends(self) -> DataFrame:
        """The cleaned popularity readings."""
        return self._clean(TRENDS)

    @cached_property
    def clicks(self) -> DataFrame:
        """The cleaned clicks."""
        return self._clean(CLICKS)

    def clicks_during(self, date_range: DateRange) -> DataFrame:
        """Return the cleaned clicks in a date range, pushing the filter down to the scan."""
        return clean_clicks_during(self.raw(CLICKS), date_range)

    @cached_property
    def stock_levels(self) -> DataFrame:
        """The closing stock levels reported by the warehouses."""
        return read_stock_levels(self.spark, self.data_dir)

    @cached_property
    def supplier_orders(self) -> DataFrame:
        """The orders placed with suppliers, and their receipts."""
        return read_supplier_orders(self.spark, self.data_dir)

    @cached_property
    def silver(self) -> SilverTables:
        """All four cleaned feeds."""
        return SilverTables(self.catalog, self.sales, self.trends, self.clicks)

    @cached_property
    def gold(self) -> DataFrame:
        """The lazily evaluated demand table, for jobs that read it once."""
        return daily_demand(self.silver)

    @cached_property
    def stored_gold(self) -> DataFrame:
        """The materialized demand table, for jobs that read it several times."""
        return materialize(self.gold)

    @cached_property
    def sales_calendar(self) -> Calendar:
        """Daily units sold for every listed product."""
        return Calendar.of_sales(self.catalog, self.sales)

    @cached_property
    def activity_calendar(self) -> Calendar:
        """Daily units sold, revenue and traffic for every listed product."""
        return Calendar.of_activity(self.catalog, self.sales, self.clicks)

    @cached_property
    def nights(self) -> list[date]:
        """The sorted delivery dates across the sales, trends and clicks feeds."""
        return get_delivery_dates(*map(self.raw, (SALES, TRENDS, CLICKS)))

    def _clean(self, feed: Feed) -> DataFrame:
        return CLEANERS[feed](self.raw(feed))
