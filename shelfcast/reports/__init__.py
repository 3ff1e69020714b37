"""Business reports on sales history and forecasts."""
