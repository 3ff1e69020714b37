"""Parse raw feed strings into typed values.

Each ``try_*`` function returns null for input that does not match its format. Formats are
validated with regular expressions because Spark's casts accept more than the feeds allow, such
as a timestamp truncated after the month.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    explode,
    floor,
    lit,
    lower,
    substr,
    substring,
    trim,
    upper,
    when,
)

from shelfcast.functions.dates import SECONDS_PER_DAY

MONEY_TYPE = "decimal(10,2)"

_DECIMAL_FRAGMENT = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_DATE_FRAGMENT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PLAIN_MONEY_PATTERN = rf"\A *{_DECIMAL_FRAGMENT} *\z"
_MONEY_PATTERN = rf"\A *{_DECIMAL_FRAGMENT}(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DATE_PATTERN = rf"\A{_DATE_FRAGMENT}\z"
_TIMESTAMP_PATTERN = rf"\A{_DATE_FRAGMENT}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"


def evaluate_once(value: Column) -> Column:
    """Evaluate an expression once per row, however many downstream filters and columns use it.

    The optimizer inlines a regular column's expression into every filter on it, but does not
    inline generator output. Use this as a top-level column in a ``select``.
    """
    return explode(array(value))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null. Other values, including whitespace, are unchanged."""
    return when(text != "", text)


def sentence_case(text: Column) -> Column:
    """Trim spaces, upper-case the first character and lower-case all others."""
    trimmed = trim(text)
    return concat(upper(substring(trimmed, 1, 1)), lower(substr(trimmed, lit(2))))


def is_money_text(text: Column) -> Column:
    """Return whether the text is a decimal, with optional sign, exponent and surrounding spaces."""
    return text.rlike(_MONEY_PATTERN)


def try_money(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to cents. Null if it reaches 100 million."""
    amount = text.try_cast(MONEY_TYPE)
    # Rounding a value like 1e-999999999 as a decimal would expand all its digits first.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    return when(text.rlike(_PLAIN_MONEY_PATTERN), amount).when(
        is_money_text(text),
        when(is_near_zero, lit(0).cast(MONEY_TYPE)).otherwise(amount),
    )


def try_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def try_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS``, with a ``T`` or space separator, as ``timestamp_ntz``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def try_epoch_or_date(text: Column) -> Column:
    """Parse a date from either integer epoch seconds (in UTC) or ``YYYY-MM-DD``."""
    epoch_day = floor(text.try_cast("long") / SECONDS_PER_DAY).try_cast("int")
    return when(text.rlike(_INTEGER_PATTERN), date_from_unix_date(epoch_day)).when(
        text.rlike(_DATE_PATTERN), text.try_cast("date")
    )
