"""Forecasts and model evaluations computed from a directory of raw feed tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting import (
    accuracy,
    categories,
    drift,
    evaluation,
    horizon,
    lagged,
    segments,
)
from shelfcast.forecasting.forest import DemandModel, score_profiles
from shelfcast.shop import Shop
from shelfcast.sources.scratch import create_scratch_folder


def active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products to forecast: each distinct id, name, category and price in Gold."""
    return horizon.get_active_products(Shop(spark, data_dir).gold)


def feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean traffic and popularity, or the defaults if it has no history."""
    shop = Shop(spark, data_dir)
    return horizon.feature_profiles(shop.catalog, shop.gold)


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next week's model features for every active product."""
    return horizon.future_features(Shop(spark, data_dir).stored_gold)


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week from weekday averages, as the model's baseline and fallback."""
    return horizon.baseline_forecast(Shop(spark, data_dir).stored_gold)


def demand_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's fitted value for every Gold row, with its training score."""
    return evaluation.evaluate_training_fit(Shop(spark, data_dir).stored_gold)


def demand_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's out-of-sample predictions for each of the last three weeks."""
    return evaluation.run_and_log_backtest(Shop(spark, data_dir).stored_gold)


def demand_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's error for six combinations of tree count and depth."""
    return evaluation.tune_hyperparameters(Shop(spark, data_dir).stored_gold)


def demand_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance of views, cart adds and popularity on the last week."""
    return evaluation.compute_permutation_importance(Shop(spark, data_dir).stored_gold)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict typical daily demand for the whole catalogue with a saved and reloaded model."""
    shop = Shop(spark, data_dir)
    model = DemandModel.fit(shop.stored_gold)
    if model.is_trained:
        path = f"{create_scratch_folder(spark, 'model')}/demand"
        model.save(path)
        model = DemandModel.load(spark, path)
    return score_profiles(
        model, horizon.feature_profiles(shop.catalog, shop.stored_gold)
    )


def category_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of daily units for each category."""
    return categories.fit_category_models(Shop(spark, data_dir).gold)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the last week's feature and demand drift against all earlier days."""
    return drift.compute_feature_drift(Shop(spark, data_dir).gold)


def lag_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily forecasts and actuals for the last week, predicted from earlier weeks only."""
    return lagged.forecast_with_lags(Shop(spark, data_dir).activity_calendar)


def learned_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly stock for a 90% service level alongside the flat-margin stock target."""
    return lagged.learned_stock(Shop(spark, data_dir).activity_calendar)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecasting method's error on the last week and its implied stock level."""
    return accuracy.evaluate_forecast_accuracy(
        accuracy.History.of(Shop(spark, data_dir).silver)
    )


def demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by sales, traffic and cart share."""
    return segments.demand_segments(Shop(spark, data_dir).activity_calendar)
