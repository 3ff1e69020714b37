"""Storage paths for the published tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.silver.cleaning import SilverTables
from shelfcast.sources.feeds import FEEDS, Feed
from shelfcast.sources.tables import read_whole_table, replace_named_table


@dataclass(frozen=True)
class Warehouse:
    """The layout of one shop's tables under a root folder.

    Attributes:
        table_prefix: Prepended to ``catalog``, ``sales``, ``trends`` and ``clicks`` to name the
            Silver tables in Spark's catalog. May include a database, as in ``shop.silver_``.
    """

    root: str
    table_prefix: str = "silver_"

    @property
    def gold_folder(self) -> str:
        """Folder containing the demand table and everything derived from it."""
        return f"{self.root}/gold"

    @property
    def gold_path(self) -> str:
        """Path to the table of daily demand per product."""
        return f"{self.gold_folder}/daily_demand"

    @property
    def forecast_path(self) -> str:
        """Path to the forecast table."""
        return f"{self.gold_folder}/forecast"

    @property
    def order_plan_path(self) -> str:
        """Path to the supplier order table."""
        return f"{self.gold_folder}/order_plan"

    @property
    def model_path(self) -> str:
        """Path to the model that produced the current forecast."""
        return f"{self.root}/models/demand"

    def silver_path(self, feed: Feed) -> str:
        """Return the path to a feed's Silver table."""
        return f"{self.root}/silver/{feed.name}"

    def replace_silver(self, feed: Feed, df: DataFrame) -> DataFrame:
        """Overwrite a feed's named Silver table and return the stored rows."""
        return replace_named_table(
            df, self.table_prefix + feed.name, self.silver_path(feed)
        )

    def read_silver(self, spark: SparkSession) -> SilverTables:
        """Read the four stored Silver tables."""
        return SilverTables(
            **{f.name: read_whole_table(spark, self.silver_path(f)) for f in FEEDS}
        )
