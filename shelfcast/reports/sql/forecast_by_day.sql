-- uses: baseline_forecast
SELECT category, forecast_date, sum(predicted_units)::BIGINT AS predicted_units
FROM baseline_forecast
WHERE category IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT NULL, forecast_date, sum(predicted_units)::BIGINT
FROM baseline_forecast
GROUP BY forecast_date
