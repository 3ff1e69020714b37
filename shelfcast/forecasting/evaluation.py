"""Evaluate the demand model, mostly on holdout weeks.

These functions scan Gold more than once, so pass a materialized table rather than a lazy plan.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from shelfcast.forecasting.forest import (
    DemandModel,
    ForestSettings,
    get_fit_parallelism,
    aggregate_examples,
    cache_training_set,
)
from shelfcast.forecasting.horizon import FEATURES, SEED
from shelfcast.functions.dates import DAYS_PER_WEEK, DateRange
from shelfcast.functions.measures import safe_divide, deterministic_sum
from shelfcast.operators.parallel import map_concurrently
from shelfcast.operators.running_totals import with_running_totals
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_empty_dataframe

log = logging.getLogger(__name__)

_EXAMPLE_COLUMNS = ["activity_date", "product_id", *FEATURES, "units_sold"]
_TUNING_SCHEMA = (
    "trees int, max_depth int, train_rows bigint, validation_rows bigint, "
    "validation_mae double, baseline_mae double, chosen boolean"
)


def split_train_test(
    gold: DataFrame, test_period: DateRange
) -> tuple[DataFrame, DataFrame]:
    """Split Gold into training rows before ``test_period`` and test rows within it."""
    activity_date = col("activity_date")
    return gold.filter(activity_date < test_period.start), gold.filter(
        test_period.holds(activity_date)
    )


def last_week(gold: DataFrame) -> DateRange:
    """Return the seven-day range ending on the latest date in Gold."""
    return DateRange.of(gold, "activity_date").ending(DAYS_PER_WEEK)


def evaluate_training_fit(gold: DataFrame) -> DataFrame:
    """Train on all Gold rows and return them with in-sample ``fitted_units`` and ``train_r2``."""
    model = DemandModel.fit(gold)
    fitted_df = model.score(gold.select(*_EXAMPLE_COLUMNS), "fitted_units")
    return fitted_df.withColumn("train_r2", lit(model.r2(gold)).cast("double"))


def backtest(gold: DataFrame, folds: int = 3) -> DataFrame:
    """Run an expanding-window backtest, scoring each week with a model trained on earlier dates.

    Fold 1 is the latest week. ``baseline_units`` is the mean of the fold's training labels.
    """
    date_range = DateRange.of(gold, "activity_date")

    def predict_fold(fold: int) -> DataFrame:
        train_df, test_df = split_train_test(
            gold, date_range.ending(DAYS_PER_WEEK, days_back=(fold - 1) * DAYS_PER_WEEK)
        )
        baseline = train_df.agg(avg("units_sold")).first()[0]
        scored_df = DemandModel.fit(train_df).score(
            test_df.select(lit(fold).alias("fold"), *_EXAMPLE_COLUMNS)
        )
        return scored_df.withColumn("baseline_units", lit(baseline).cast("double"))

    parallelism = get_fit_parallelism(gold.sparkSession, gold.count())
    predictions = map_concurrently(
        gold.sparkSession, predict_fold, range(1, folds + 1), parallelism
    )
    return reduce(DataFrame.union, predictions)


def compute_fold_errors(predictions: DataFrame) -> DataFrame:
    """Compute the model and baseline mean absolute error (MAE) for each :func:`backtest` fold."""
    return (
        predictions.withColumn("rows", lit(1))
        .groupBy("fold")
        .agg(
            count("*").alias("test_rows"),
            _weighted_mae(col("expected_units")).alias("model_mae"),
            _weighted_mae(col("baseline_units")).alias("baseline_mae"),
        )
        .orderBy("fold")
    )


def run_and_log_backtest(gold: DataFrame) -> DataFrame:
    """Run a :func:`backtest`, log each fold's errors and return the predictions."""
    predictions = materialize(backtest(gold))
    for fold_metrics in compute_fold_errors(predictions).collect():
        log.info(
            "Fold %d, %d rows: mean absolute error %.4f, baseline %.4f", *fold_metrics
        )
    return predictions


def tune_hyperparameters(
    gold: DataFrame,
    trees: Sequence[int] = (20, 100),
    depths: Sequence[int] = (4, 8, 12),
) -> DataFrame:
    """Grid-search tree count and max depth, using the last week as the validation set.

    The combination with the lowest MAE is ``chosen``. Ties go to fewer trees, then lower depth.
    """
    spark = gold.sparkSession
    train_df, validation_df = split_train_test(gold, last_week(gold))
    train_rows, mean_units = train_df.agg(count("*"), avg("units_sold")).first()
    if not train_rows:
        return create_empty_dataframe(spark, _TUNING_SCHEMA)
    validation_examples = materialize(aggregate_examples(validation_df))
    validation_rows, baseline_mae = validation_examples.agg(
        F.sum("rows"), _weighted_mae(lit(mean_units))
    ).first()

    with cache_training_set(train_df) as train_examples:

        def evaluate_params(params: tuple[int, int]) -> tuple[float, int, int]:
            scored_df = DemandModel.fit_prepared(
                train_examples, ForestSettings(*params)
            ).score(validation_examples)
            return (
                scored_df.agg(_weighted_mae(col("expected_units"))).first()[0],
                *params,
            )

        # Start the largest forests first because they take longest to train.
        param_grid = sorted(product(trees, depths), reverse=True)
        results = map_concurrently(
            spark, evaluate_params, param_grid, get_fit_parallelism(spark, train_rows)
        )
    rows = [
        {
            "trees": num_trees,
            "max_depth": max_depth,
            "train_rows": train_rows,
            "validation_rows": validation_rows,
            "validation_mae": mae,
            "baseline_mae": baseline_mae,
            "chosen": rank == 0,
        }
        for rank, (mae, num_trees, max_depth) in enumerate(sorted(results))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), _TUNING_SCHEMA)


def compute_permutation_importance(gold: DataFrame, seed: int = SEED) -> DataFrame:
    """Measure the increase in the last week's MAE when each feature is permuted in turn."""
    train_df, test_df = split_train_test(gold, last_week(gold))
    model = DemandModel.fit(train_df)
    permuted_df = _with_permuted_features(test_df.select(*FEATURES, "units_sold"), seed)

    # Score each row once unchanged (feature is null) and once per permuted feature.
    feature = col("feature")
    variants = permuted_df.withColumn(
        "feature", explode(lit([None, *FEATURES]))
    ).select(
        feature,
        *(
            when(feature == f, col("donor")[f]).otherwise(col(f)).alias(f)
            for f in FEATURES
        ),
        "units_sold",
    )
    weighted_examples = variants.groupBy(*variants.columns).agg(
        count("*").alias("rows")
    )
    errors = materialize(
        model.score(weighted_examples)
        .groupBy(feature)
        .agg(
            F.sum("rows").alias("test_rows"),
            _weighted_mae(col("expected_units")).alias("mae"),
        )
    )
    base_mae = errors.filter(feature.isNull()).select("mae").scalar()
    return errors.filter(feature.isNotNull()).select(
        feature,
        "test_rows",
        base_mae.alias("base_mae"),
        col("mae").alias("shuffled_mae"),
        (col("mae") - base_mae).alias("importance"),
    )


def _with_permuted_features(df: DataFrame, seed: int) -> DataFrame:
    """Add a ``donor`` struct of feature values from a single seeded permutation of all rows."""
    # Duplicate rows are interchangeable, so the arbitrary tiebreaker does not affect the result.
    df_with_id = df.withColumn("copy", monotonically_increasing_id())
    indexed_df = materialize(
        with_running_totals(df_with_id, [*df.columns, "copy"], {"place": lit(1)})
    )
    hashed_df = indexed_df.select(
        struct(*FEATURES).alias("donor"), xxhash64(lit(seed), "place").alias("draw")
    )
    permuted_df = with_running_totals(hashed_df, ["draw", "donor"], {"place": lit(1)})
    return indexed_df.join(permuted_df, "place").select(*df.columns, "donor")


def _weighted_mae(prediction: Column) -> Column:
    """Return the mean absolute error, weighted by the count in the ``rows`` column."""
    error = F.abs(col("units_sold") - prediction)
    return safe_divide(deterministic_sum(error * col("rows")), F.sum("rows"))
