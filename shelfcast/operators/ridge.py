"""Per-group ridge regression computed from a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, when

from shelfcast.functions.measures import has_multiple_values


def fit_ridge_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    penalty: float = 1.0,
) -> DataFrame:
    """Regress ``label`` on a few unscaled features per group, without penalising the intercept.

    Means and covariances are partially aggregated before the shuffle, so a group of any size
    shuffles one row per task. Features and label must not be null.

    Returns:
        The keys, ``train_rows``, ``intercept``, a ``<feature>_coef`` for each feature, and
        ``train_r2``, which is null where the label is constant.
    """
    columns = [*features, label]
    moments = df.groupBy(*keys).agg(
        count("*").alias("train_rows"),
        *(avg(name).alias(f"mean_{i}") for i, name in enumerate(columns)),
        *(
            # Use exactly zero scatter for constant columns to avoid floating-point error.
            when(
                has_multiple_values(x) & has_multiple_values(y),
                covar_pop(x, y) * count("*"),
            )
            .otherwise(0.0)
            .alias(f"scatter_{i}_{j}")
            for (i, x), (j, y) in combinations_with_replacement(enumerate(columns), 2)
        ),
    )

    def get_scatter(i: int, j: int) -> Column:
        return col(f"scatter_{min(i, j)}_{max(i, j)}")

    label_idx = len(features)
    matrix = [
        [get_scatter(i, j) + penalty * (i == j) for j in range(label_idx)]
        for i in range(label_idx)
    ]
    solution = _solve_linear_system(
        matrix, [get_scatter(i, label_idx) for i in range(label_idx)]
    )
    coefficient_names = [f"{feature}_coef" for feature in features]
    fitted = moments.withColumns(dict(zip(coefficient_names, solution, strict=True)))

    coefficients = list(enumerate(map(col, coefficient_names)))
    intercept = col(f"mean_{label_idx}") - sum(
        c * col(f"mean_{i}") for i, c in coefficients
    )
    explained = sum(
        c * (get_scatter(i, label_idx) + penalty * c) for i, c in coefficients
    )
    return fitted.select(
        *keys,
        "train_rows",
        intercept.alias("intercept"),
        *coefficient_names,
        try_divide(explained, get_scatter(label_idx, label_idx)).alias("train_r2"),
    )


def _solve_linear_system(matrix: list[list[Column]], rhs: list[Column]) -> list[Column]:
    """Solve a positive definite system by Gaussian elimination; such systems need no pivoting."""
    if not matrix:
        return []
    (pivot, *pivot_row), *lower_rows = matrix
    sub_solution = _solve_linear_system(
        [
            [x - row[0] / pivot * t for x, t in zip(row[1:], pivot_row, strict=True)]
            for row in lower_rows
        ],
        [
            t - row[0] / pivot * rhs[0]
            for row, t in zip(lower_rows, rhs[1:], strict=True)
        ],
    )
    return [
        (rhs[0] - sum(t * x for t, x in zip(pivot_row, sub_solution, strict=True)))
        / pivot,
        *sub_solution,
    ]
