"""Definitions of the four raw feeds, and readers for the raw Parquet tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Feed:
    """A raw feed definition. All source fields arrive as strings.

    Attributes:
        name: Short feed name, also used for its Silver table.
        table: Name of the Parquet table that stores the raw rows.
        file_name: Name of the delivered file or folder.
        fields: Mapping from column name to source field name.
        nightly: Whether rows arrive in nightly batches and therefore have a ``landed_on`` date.
    """

    name: str
    table: str
    file_name: str
    fields: Mapping[str, str]
    nightly: bool = True

    @property
    def is_csv(self) -> bool:
        """Whether the feed is delivered as CSV rather than JSON."""
        return self.file_name.endswith(".csv")

    @property
    def text_schema(self) -> str:
        """The DDL schema of the feed's source fields, all typed as strings."""
        return ", ".join(f"{column} string" for column in self.fields)

    @property
    def schema(self) -> str:
        """The DDL schema of the feed's raw table."""
        return (
            f"{self.text_schema}, landed_on date" if self.nightly else self.text_schema
        )


# File and field names match those delivered by the shop's source systems.
CATALOG = Feed(
    name="catalog",
    table="catalog_feed",
    file_name="catalogue_produits.csv",
    fields={
        "product_id": "Produit ID",
        "product_name": "Nom du produit",
        "category": "Catégorie",
        "price": "Prix",
    },
    nightly=False,
)
SALES = Feed(
    name="sales",
    table="sales_feed",
    file_name="historique_ventes.csv",
    fields={
        "order_id": "Identifiant Commande",
        "sale_time": "Date de vente",
        "product_id": "Produit ID",
        "quantity": "Quantité vendue",
        "amount": "Montant de la vente",
    },
)
TRENDS = Feed(
    name="trends",
    table="trend_feed",
    file_name="tendances_externes.json",
    fields={
        "keyword": "Mot-clé ou tendance",
        "popularity": "Indice de popularité",
        "collected": "Date de collecte",
        "category": "cat_associee",
    },
)
CLICKS = Feed(
    name="clicks",
    table="click_feed",
    file_name="clickstream.json",
    fields={
        "session_id": "Session ID",
        "click_time": "Date/Heure de clic",
        "action_type": "Page visitée / Action",
        "user_id": "Utilisateur",
        "product_id": "prod_concerne",
    },
)
FEEDS = (CATALOG, SALES, TRENDS, CLICKS)

CATALOG_UPDATES_SCHEMA = f"update_id bigint, {CATALOG.text_schema}, delisted boolean, effective_on date, landed_on date"
LANDING_FILES_SCHEMA = (
    "file_id bigint, drop_id bigint, file_name string, file_text string"
)
STOCK_LEVELS_SCHEMA = (
    "report_id bigint, product_id string, warehouse_id bigint, stock_on date, on_hand int, "
    "landed_on date"
)
SUPPLIER_ORDERS_SCHEMA = (
    "purchase_id bigint, supplier_id bigint, product_id string, warehouse_id bigint, "
    "ordered_on date, lead_days int, ordered_units int, cancelled boolean, "
    "receipts array<struct<received_on: date, units: int>>"
)


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw table."""
    return spark.read.schema(feed.schema).parquet(f"{data_dir}/{feed.table}.parquet")


def read_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw catalog updates, each containing a full replacement row."""
    return spark.read.schema(CATALOG_UPDATES_SCHEMA).parquet(
        f"{data_dir}/catalog_updates.parquet"
    )


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landing files from affiliate shops, one row per file with its full text."""
    return spark.read.schema(LANDING_FILES_SCHEMA).parquet(
        f"{data_dir}/landing_files.parquet"
    )


def read_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read closing stock reports by product, warehouse and day. A day may have multiple reports."""
    return spark.read.schema(STOCK_LEVELS_SCHEMA).parquet(
        f"{data_dir}/stock_levels.parquet"
    )


def read_supplier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read supplier orders with their receipts. Rows with the same ID are duplicates."""
    return spark.read.schema(SUPPLIER_ORDERS_SCHEMA).parquet(
        f"{data_dir}/supplier_orders.parquet"
    )


def stream_feed(
    spark: SparkSession, folder: str, feed: Feed, max_batch_bytes: int
) -> DataFrame:
    """Stream a feed's raw rows from Parquet files arriving in a folder.

    Each micro-batch reads the oldest unprocessed files up to ``max_batch_bytes``, and always
    includes at least one file.
    """
    reader = spark.readStream.schema(feed.schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(folder)
