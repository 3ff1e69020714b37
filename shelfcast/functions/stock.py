"""Rules for converting demand estimates into stock targets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, rint, when

# Stock per unit of predicted demand, including a 50% safety margin.
SAFETY_FACTOR = 1.5

_ROUNDING_SCALE = 1e10


def round_estimate(estimate: Column) -> Column:
    """Round to ten decimals so floating-point error does not add a unit when rounding up."""
    return rint(estimate * _ROUNDING_SCALE) / _ROUNDING_SCALE


def whole_units(estimate: Column) -> Column:
    """Round an estimate up to whole units, clamping negatives to 0 and preserving nulls."""
    return when(estimate < 0, 0).otherwise(ceil(estimate))


def target_stock(units: Column, factor: float = SAFETY_FACTOR) -> Column:
    """Return demand plus its safety margin, rounded up to whole units."""
    return whole_units(units * factor)


def with_stock_targets(estimates_df: DataFrame) -> DataFrame:
    """Add ``predicted_units`` and ``target_stock`` columns derived from ``expected_units``."""
    units = whole_units(col("expected_units"))
    return estimates_df.withColumns(
        {"predicted_units": units, "target_stock": target_stock(units)}
    )
