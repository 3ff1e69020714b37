"""Pre-flight checks that all four feeds have been delivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    forall,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from shelfcast.functions.measures import total
from shelfcast.sources.feed_files import FeedFolder
from shelfcast.sources.feeds import FEEDS


class MissingFeedError(FileNotFoundError):
    """Raised when a feed has no files, or only empty ones."""


def audit_drops(files: DataFrame) -> DataFrame:
    """Return one row per drop and feed with the file's size and presence and the drop's readiness."""
    return _audit_file_sizes(
        files.withColumn("size_bytes", octet_length("file_text")), ["drop_id"]
    )


def audit_folder(spark: SparkSession, folder: FeedFolder) -> DataFrame:
    """Run the same audit as :func:`audit_drops` on the feed files in one folder."""
    return _audit_file_sizes(folder.sizes(spark), [])


def require_feeds(audit: DataFrame) -> None:
    """Raise :class:`MissingFeedError`, naming the feeds, if the audit found any missing or empty."""
    missing = audit.filter(~col("present")).select("file_name").distinct().collect()
    if missing:
        names = ", ".join(sorted(name for (name,) in missing))
        raise MissingFeedError(f"Absent or empty feeds: {names}")


def _audit_file_sizes(sizes: DataFrame, keys: list[str]) -> DataFrame:
    feed_structs = [
        struct(
            lit(feed.file_name).alias("file_name"),
            total(when(col("file_name") == feed.file_name, col("size_bytes"))).alias(
                "size_bytes"
            ),
        )
        for feed in FEEDS
    ]
    is_ready = forall("feeds", lambda feed: feed["size_bytes"] > 0)
    return (
        sizes.groupBy(*keys)
        .agg(array(*feed_structs).alias("feeds"))
        .select(*keys, inline("feeds"), is_ready.alias("drop_ready"))
        .withColumn("present", col("size_bytes") > 0)
        .select(*keys, "file_name", "size_bytes", "present", "drop_ready")
    )
