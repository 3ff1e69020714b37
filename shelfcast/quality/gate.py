"""Blocking quality gate on sales amounts, run between Silver and Gold."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from shelfcast.functions.parsing import try_money

log = logging.getLogger(__name__)


class QualityGateError(ValueError):
    """Raised when sales contain invalid amounts that must not reach Gold."""


def with_typed_amount(raw_sales: DataFrame) -> DataFrame:
    """Cast ``amount`` to the money type, using null for unparseable values. No rows are dropped."""
    return raw_sales.withColumn("amount", try_money(col("amount")))


def amount_rules() -> dict[str, Column]:
    """Return the default rules as violation conditions, keyed by the name of their count column."""
    amount = col("amount")
    return {"null_amounts": amount.isNull(), "non_positive_amounts": amount <= 0}


def build_gate_aggregates(rules: Mapping[str, Column]) -> list[Column]:
    """Build aggregate expressions for ``checked_rows`` and each rule's violation count."""
    violation_counts = (
        count_if(condition).alias(name) for name, condition in rules.items()
    )
    return [F.count("*").alias("checked_rows"), *violation_counts]


def build_gate_report(
    sales: DataFrame, extra_rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row with the gate's counts and a ``passed`` flag. Empty input passes."""
    rules = {**amount_rules(), **(extra_rules or {})}
    return sales.agg(*build_gate_aggregates(rules)).withColumn(
        "passed", sum(map(col, rules)) == 0
    )


def enforce_quality_gate(
    sales: DataFrame, extra_rules: Mapping[str, Column] | None = None
) -> None:
    """Raise :class:`QualityGateError`, listing all counts, if any sale violates a rule."""
    report = build_gate_report(sales, extra_rules).first().asDict()
    if not report.pop("passed"):
        counts = ", ".join(
            f"{count} {name.replace('_', ' ')}" for name, count in report.items()
        )
        raise QualityGateError(f"Quality gate failed: {counts}")
    log.info("Quality gate passed on %d sales", report["checked_rows"])
