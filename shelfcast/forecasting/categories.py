"""Small, interpretable linear demand models for category managers."""

from pyspark.sql import DataFrame

from shelfcast.forecasting.horizon import FEATURES
from shelfcast.functions.nulls import all_not_null
from shelfcast.operators.ridge import fit_ridge_per_group


def fit_category_models(gold: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of units sold on views, cart adds and popularity per category."""
    categorized_df = gold.filter(all_not_null("category"))
    return fit_ridge_per_group(
        categorized_df, ["category"], FEATURES, "units_sold", penalty
    )
