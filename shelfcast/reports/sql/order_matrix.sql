-- uses: baseline_forecast
SELECT product_id, product_name, category, unit_price,
    sum(predicted_units)::BIGINT AS predicted_units, sum(target_stock)::BIGINT AS target_stock
FROM baseline_forecast
WHERE product_name IS NOT NULL AND category IS NOT NULL AND unit_price IS NOT NULL
GROUP BY ALL
