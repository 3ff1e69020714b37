"""As-of join that matches each row to the latest event at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, last, struct, when

from shelfcast.functions.nulls import all_not_null
from shelfcast.operators.skew import SALT_COLUMN, salt_hot_keys


def as_of_join(
    facts: DataFrame, events: DataFrame, join_keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add a ``latest`` struct with the last event for each fact's key at or before its timestamp.

    Facts and events are unioned and scanned in a single window pass, avoiding a many-to-many
    join. Hot keys are salted; callers must bound the number of events for such keys and supply
    at most one event per key and timestamp. Events with a null timestamp sort first. Facts
    with a null timestamp or join key match no event.
    """
    facts, events, join_keys = salt_hot_keys(
        facts, events.filter(all_not_null(*join_keys)), join_keys
    )
    event_struct = struct(*events.drop(*join_keys).columns).alias("_event")
    events = events.select(*join_keys, time_col, event_struct)
    is_fact = isnull("_event")
    window = (
        Window.partitionBy(*join_keys)
        .orderBy(time_col, is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_event = when(
        col(time_col).isNotNull(), last("_event", ignorenulls=True).over(window)
    )
    return (
        facts.unionByName(events, allowMissingColumns=True)
        .withColumn("latest", latest_event)
        .filter(is_fact)
        .drop(SALT_COLUMN, "_event")
    )
