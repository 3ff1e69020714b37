import hmac
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from shelfcast.functions import parsing
from shelfcast.functions.dates import (
    DateRange,
    from_wall_seconds,
    wall_seconds,
    week_start,
)
from shelfcast.functions.hashing import derive_hmac_pads, hmac_sha256
from shelfcast.functions.stock import target_stock, whole_units
from shelfcast.session import session_option
from tests.support import day, make_dataframe


def assert_function_outputs(spark, column_fn, cases, input_type="string"):
    for ansi_enabled in ("true", "false"):
        with session_option(spark, "spark.sql.ansi.enabled", ansi_enabled):
            input_df = make_dataframe(
                spark, [(value,) for value in cases], f"value {input_type}"
            )
            assert (
                dict(input_df.select("value", column_fn(col("value"))).collect())
                == cases
            )


def test_try_money_rounds_to_cents_half_away_from_zero(spark):
    valid = {
        " 7 ": "7",
        "+3.005": "3.01",
        "-3.005": "-3.01",
        ".5": "0.5",
        "5.": "5",
        "0.004": "0",
    }
    valid |= {"1.5e2": "150", "5E-3": "0.01", "1e-999999999": "0", "0e99": "0"}
    invalid = [
        "12,50",
        "NaN",
        "",
        " ",
        "\t7",
        "7\n",
        "1e8",
        "99999999.995",
        "1e999",
        "٧",
        None,
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_function_outputs(spark, parsing.try_money, cases)


def test_try_integer_accepts_only_plain_integers_in_range(spark):
    invalid = ["+1", " 1", "1.0", "2147483648", "deux", ""]
    assert_function_outputs(
        spark, parsing.try_integer, {"-12": -12, "007": 7} | dict.fromkeys(invalid)
    )


def test_try_time_requires_full_timestamp_and_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    invalid = [
        "2024-03",
        "2024-03-10",
        "2024-03-10T02:3",
        "2024-02-30T00:00:00",
        "hier soir",
    ]
    cases = {"2024-03-10T02:30:00": dst_gap_time, "2024-03-10 02:30:00": dst_gap_time}
    assert_function_outputs(
        spark,
        parsing.try_time,
        cases | dict.fromkeys([*invalid, "2024-03-10T02:30:00Z"]),
    )


def test_try_epoch_or_date_parses_integers_as_epoch_seconds(spark):
    cases = {
        "1709251200": date(2024, 3, 1),
        "1709251199": date(2024, 2, 29),
        "-1": date(1969, 12, 31),
        "20240301": date(1970, 8, 23),
        "2024-03-02": date(2024, 3, 2),
    }
    invalid = ["01/03/2024", "2024-3-2", "9" * 30]
    assert_function_outputs(
        spark, parsing.try_epoch_or_date, cases | dict.fromkeys(invalid)
    )


def test_sentence_case_trims_only_spaces(spark):
    cases = {
        " éCRIN  XL ": "Écrin  xl",
        "\tLED": "\tled",
        "🎁 BOX": "🎁 box",
        "  ": "",
        None: None,
    }
    assert_function_outputs(spark, parsing.sentence_case, cases)


def test_units_and_target_stock_are_rounded_up(spark):
    assert_function_outputs(
        spark, whole_units, {-1.4: 0, 0.01: 1, 2.0: 2, 2.1: 3, None: None}, "double"
    )
    assert_function_outputs(
        spark, target_stock, {0: 0, 1: 2, 2: 3, 3: 5, -2: 0}, "bigint"
    )


def test_wall_seconds_ignore_daylight_saving(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59)]
    epoch_seconds = {
        ts: int((ts - datetime(1970, 1, 1)).total_seconds()) for ts in timestamps
    }
    assert_function_outputs(spark, wall_seconds, epoch_seconds, "timestamp_ntz")
    assert_function_outputs(
        spark,
        from_wall_seconds,
        {seconds: ts for ts, seconds in epoch_seconds.items()},
        "bigint",
    )


def test_week_start_is_monday_across_year_boundary(spark):
    monday = date(2024, 12, 30)
    assert_function_outputs(
        spark, week_start, {monday: monday, date(2025, 1, 5): monday}, "date"
    )


@pytest.mark.parametrize("length", [5, 64, 100])
def test_hmac_matches_standard_library(spark, length):
    # Dummy key for testing only.
    secret = b"k" * length
    pads = struct(
        *(lit(pad).alias(name) for name, pad in derive_hmac_pads(secret).items())
    )
    cases = {
        text: hmac.digest(secret, text.encode(), "sha256").hex() for text in ("", "é")
    }
    assert_function_outputs(
        spark, lambda text: hmac_sha256(text, pads), cases | {None: None}
    )


def test_date_range_length_trailing_window_and_validation():
    date_range = DateRange(day(1), day(20))
    assert len(date_range) == 20
    assert date_range.ending(2, days_back=7).days() == [day(12), day(13)]
    assert DateRange().ending(7).days() == []
    with pytest.raises(ValueError, match="after the last day"):
        DateRange(day(2), day(1))
