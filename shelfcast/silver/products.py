"""The product catalog: current state, version history and categories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.nulls import all_not_null
from shelfcast.operators.upsert import deduplicate_by_key
from shelfcast.sources.logged_tables import UpsertTable
from shelfcast.sources.tables import PartitionedTable

_DETAIL_COLUMNS = ("product_name", "category", "price")

# Initial rows have a null date and update ID, so any update takes precedence over them.
# Ties between initial rows are broken by the detail columns.
_PRECEDENCE = ("effective_on", "update_id", "price", "product_name", "category")

_STORED_SCHEMA = (
    "product_id string, product_name string, category string, price decimal(10,2), "
    "delisted boolean, effective_on date, update_id bigint, bucket int"
)


def listed_products(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null ``product_id`` values in the catalog."""
    return catalog.filter(all_not_null("product_id")).select("product_id").distinct()


def product_categories(catalog: DataFrame) -> DataFrame:
    """Return the distinct (``product_id``, ``category``) pairs where neither is null."""
    columns = ("product_id", "category")
    return catalog.filter(all_not_null(*columns)).select(*columns).distinct()


def catalog_history(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history, with versions valid in [``valid_from``, ``valid_to``).

    A null bound is open-ended. No-op updates create no version, and a delisting closes the
    current version without opening another. Updates are first deduplicated by product and day,
    so each window partition holds at most one row per day.
    """
    changes = deduplicate_by_key(
        _catalog_to_initial_changes(catalog).unionByName(_updates_to_changes(updates)),
        ["product_id", "effective_on"],
        _PRECEDENCE[1:],
    )
    window = Window.partitionBy("product_id").orderBy("effective_on")
    state = when(~col("delisted"), struct(*_DETAIL_COLUMNS))
    versions = (
        changes.withColumn("unchanged", state.eqNullSafe(lag(state).over(window)))
        .filter(~col("unchanged"))
        .withColumn("valid_to", lead("effective_on").over(window))
    )
    return versions.filter(~col("delisted")).select(
        "product_id",
        row_number().over(window).alias("version_no"),
        *_DETAIL_COLUMNS,
        col("effective_on").alias("valid_from"),
        "valid_to",
    )


class CatalogTable:
    """Stores the current catalog, keeping the latest row per product by effective date.

    A delisted product is kept as a tombstone so that an older, late-arriving update cannot
    restore it. ``num_buckets`` must not change for the lifetime of a table.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = 16) -> None:
        base_table = PartitionedTable(
            spark, path, _STORED_SCHEMA, "bucket", ("product_id",)
        )
        self._table = UpsertTable(base_table, "product_id", _PRECEDENCE)
        self._buckets = num_buckets

    def load(self, catalog: DataFrame) -> None:
        """Load the initial catalog, keeping the highest-priced row for duplicate product IDs."""
        self._upsert(_catalog_to_initial_changes(catalog))

    def merge(self, updates: DataFrame) -> None:
        """Upsert cleaned updates. The result is unaffected by arrival order or duplicates."""
        self._upsert(_updates_to_changes(updates))

    def read(self) -> DataFrame:
        """Return the listed products, each with the ``update_id`` of its latest update, if any."""
        active_products = self._table.read().filter(~col("delisted"))
        return active_products.select("product_id", *_DETAIL_COLUMNS, "update_id")

    def _upsert(self, changes: DataFrame) -> None:
        bucket = pmod(xxhash64("product_id"), lit(self._buckets)).cast("int")
        self._table.merge(changes.withColumn("bucket", bucket))


def _updates_to_changes(updates: DataFrame) -> DataFrame:
    return updates.filter(all_not_null("product_id")).select(
        "product_id",
        *_DETAIL_COLUMNS,
        col("delisted").eqNullSafe(True).alias("delisted"),
        "effective_on",
        "update_id",
    )


def _catalog_to_initial_changes(catalog: DataFrame) -> DataFrame:
    default_columns = {
        "delisted": lit(False),
        "effective_on": lit(None).cast("date"),
        "update_id": lit(None).cast("long"),
    }
    return _updates_to_changes(catalog.withColumns(default_columns))
