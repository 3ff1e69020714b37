"""Week-ahead models trained on lag features and evaluated on a final holdout week.

The calendar is split into weeks numbered backwards from its last day; week 0 is the holdout. Each
example is one product-week with four weekly lags, so the data is a seventh of the calendar's size.
If a partial week remains at the start, one extra example per product is aligned to the first day.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_sub,
    datediff,
    explode,
    expm1,
    floor,
    greatest,
    hypot,
    lead,
    lit,
    log1p,
    percentile,
    posexplode,
    sequence,
    some,
    sqrt,
    struct,
    when,
)

from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.measures import safe_divide, total, sum_measures
from shelfcast.functions.stock import target_stock, whole_units
from shelfcast.series.calendar import Calendar
from shelfcast.sources.scratch import materialize

_LAG_WEEKS = 4
# One holdout week, one training week, and the training week's lags.
_MIN_WEEKS = _LAG_WEEKS + 2

# Round coefficients to this many decimals; further digits depend on summation order.
_DECIMALS = 6

# Approximate relative error of the sqrt(weekly units) estimate, excluding count noise.
_RELATIVE_SPREAD = 0.3
_ERROR_QUANTIZATION_SCALE = 100


def has_enough_weeks(calendar: Calendar) -> bool:
    """Return whether the calendar is long enough for these models to produce any rows."""
    return len(calendar.span) >= _MIN_WEEKS * DAYS_PER_WEEK


def forecast_with_lags(calendar: Calendar) -> DataFrame:
    """Return actual, previous-week and forecast units for each product and holdout day.

    A global linear model predicts a week's mean ``ln(1 + units)`` from lagged sales and
    traffic, and weekday factors convert that to daily forecasts. Returns no rows if the
    calendar is shorter than six weeks.
    """
    lags = _lag_columns()
    estimate = col("estimate")
    day = col("day")
    features = [
        *(week["log_level"] for week in lags),
        *(_log(feature / DAYS_PER_WEEK) for feature in _lag_features(lags)),
    ]
    predictions_df = _with_regression_estimate(
        _build_weekly_examples(calendar), features, col("log_level")
    )
    slopes = (
        safe_divide(
            F.sum(estimate * _log(col("daily")[weekday])), F.sum(estimate * estimate)
        )
        for weekday in range(DAYS_PER_WEEK)
    )
    weekday_factors = [
        round(slope or 0.0, _DECIMALS)
        for slope in _get_training_set(predictions_df).agg(*slopes).first()
    ]
    return (
        _get_holdout_set(predictions_df)
        .select("*", posexplode("daily").alias("day", "units_sold"))
        .select(
            "product_id",
            date_sub(calendar.span.end, DAYS_PER_WEEK - 1 - day).alias("forecast_date"),
            "units_sold",
            lags[0]["daily"][day].alias("naive_units"),
            expm1(estimate * lit(weekday_factors)[day]).alias("expected_units"),
        )
    )


def learned_stock(calendar: Calendar, service_level: float = 0.9) -> DataFrame:
    """Estimate the stock each product needs to cover the holdout week at a service level.

    A linear model predicts the square root of weekly units, which stabilises variance across slow
    and fast sellers. The safety margin is a quantile of the training residuals, so slow sellers
    get proportionally more than steady fast ones. Returns no rows for a calendar under six weeks.
    """
    lags = _lag_columns()
    actual = _clamped_sqrt(col("units"))
    estimate = col("estimate")
    features = [*_lag_features(lags), *(week["units"] for week in lags[1:])]
    predictions_df = _with_regression_estimate(
        _build_weekly_examples(calendar),
        [_clamped_sqrt(feature) for feature in features],
        actual,
    )
    error_scale = hypot(lit(1.0), _RELATIVE_SPREAD * estimate)
    margin = _compute_error_quantile(
        _get_training_set(predictions_df),
        (actual - estimate) / error_scale,
        service_level,
    )
    stock = F.pow(greatest(estimate + margin * error_scale, lit(0.0)), 2)
    return _get_holdout_set(predictions_df).select(
        "product_id",
        col("units").alias("week_units"),
        target_stock(lags[0]["units"]).alias("flat_stock"),
        whole_units(stock).alias("learned_stock"),
    )


def _build_weekly_examples(calendar: Calendar) -> DataFrame:
    """Build product-week rows with ``daily`` units, their sum and a ``past_<n>`` struct per lag."""
    num_weeks, extra_days = divmod(len(calendar.span), DAYS_PER_WEEK)
    opening = col("opening")
    age = col("age")
    units = col("units_sold")
    # Number the start-aligned example's weeks as if a holdout week immediately followed them.
    opening_age = (
        _MIN_WEEKS * DAYS_PER_WEEK - 1 - calendar.span.offset(col("activity_date"))
    )
    ages = array(datediff(calendar.span.end, "activity_date"), opening_age)
    # A placeholder row every seven days gives each listed product every week, in either alignment.
    day_offsets = sequence(
        lit(0), lit(max(len(calendar.span) - 1, 0)), lit(DAYS_PER_WEEK)
    )
    date_spine_df = (
        calendar.products()
        .select("product_id", explode(day_offsets).alias("age"))
        .select("product_id", date_sub(calendar.span.end, age).alias("activity_date"))
        .withColumn("listed", lit(True))
    )
    daily_units = [
        total(when(col("day") == day, units)) for day in range(DAYS_PER_WEEK)
    ]
    weekly_df = (
        calendar.daily.unionByName(date_spine_df, allowMissingColumns=True)
        .filter(lit(has_enough_weeks(calendar)))
        .repartition("product_id")
        .select("*", posexplode(ages).alias("opening", "age"))
        .filter((opening == 0) | (lit(extra_days > 0) & (age >= DAYS_PER_WEEK)))
        .withColumns(
            {
                "week": floor(age / DAYS_PER_WEEK),
                "day": DAYS_PER_WEEK - 1 - age % DAYS_PER_WEEK,
            }
        )
        .groupBy("product_id", "opening", "week")
        .agg(
            array(*daily_units).alias("daily"),
            _mean([_log(value) for value in daily_units]).alias("log_level"),
            total(units).alias("units"),
            *sum_measures("views", "cart_adds"),
            some("listed").alias("listed"),
        )
        .filter("listed")
        .drop("listed")
    )
    week_struct = struct("daily", "log_level", "units", "views", "cart_adds")
    latest_first_window = Window.partitionBy("product_id", "opening").orderBy("week")
    lags = {
        f"past_{lag}": lead(week_struct, lag).over(latest_first_window)
        for lag in range(1, _LAG_WEEKS + 1)
    }
    num_full_weeks = when(opening == 0, num_weeks).otherwise(_MIN_WEEKS)
    return materialize(
        weekly_df.withColumns(lags).filter(col("week") < num_full_weeks - _LAG_WEEKS)
    )


def _get_holdout_set(examples_df: DataFrame) -> DataFrame:
    return examples_df.filter(col("week") == 0)


def _get_training_set(examples_df: DataFrame) -> DataFrame:
    return examples_df.filter(col("week") > 0)


def _lag_columns() -> list[Column]:
    """Return the weekly lag columns, most recent first."""
    return [col(f"past_{lag}") for lag in range(1, _LAG_WEEKS + 1)]


def _lag_features(lags: Sequence[Column]) -> list[Column]:
    """Return units, views and cart adds for the latest lag, then their means over all lags."""
    measures = ("units", "views", "cart_adds")
    averages = [_mean([week[measure] for week in lags]) for measure in measures]
    return [*(lags[0][measure] for measure in measures), *averages]


def _mean(values: Sequence[Column]) -> Column:
    return sum(values) / len(values)


def _log(value: Column) -> Column:
    return log1p(greatest(value, lit(0)))


def _clamped_sqrt(value: Column) -> Column:
    return sqrt(greatest(value, lit(0)))


def _with_regression_estimate(
    examples_df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Fit least squares on the training weeks and add its ``estimate``, clamped to at least 0."""
    if examples_df.isEmpty():
        return examples_df.withColumn("estimate", lit(0.0))
    feature_names = [f"feature_{i}" for i in range(len(features))]
    features_df = examples_df.withColumns(
        {**dict(zip(feature_names, features, strict=True)), "label": label}
    )
    train_df = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        _get_training_set(features_df)
    )
    # The normal equation solver needs one pass. Light regularisation handles collinear features.
    model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    terms = (
        weight * col(name) for weight, name in zip(weights, feature_names, strict=True)
    )
    estimate = sum(terms, lit(round(model.intercept, _DECIMALS)))
    return features_df.withColumn("estimate", greatest(estimate, lit(0.0)))


def _compute_error_quantile(
    examples_df: DataFrame, error: Column, quantile: float
) -> float:
    """Compute a quantile of scaled errors. Binning them first makes an exact percentile cheap."""
    histogram_df = examples_df.groupBy(
        ceil(error * _ERROR_QUANTIZATION_SCALE).alias("step")
    ).count()
    quantile_bin = histogram_df.agg(percentile("step", quantile, col("count"))).first()[
        0
    ]
    return (quantile_bin or 0) / _ERROR_QUANTIZATION_SCALE
