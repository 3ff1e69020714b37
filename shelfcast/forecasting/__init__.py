"""Demand models, their evaluation and the forecasts they produce."""
