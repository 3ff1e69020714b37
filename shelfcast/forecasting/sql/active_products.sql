-- uses: daily_demand
SELECT DISTINCT product_id, product_name, category, unit_price::DOUBLE AS unit_price
FROM daily_demand
