-- uses: baseline_forecast
SELECT category, count(DISTINCT product_id) AS products
FROM baseline_forecast
WHERE category IS NOT NULL
GROUP BY ALL
