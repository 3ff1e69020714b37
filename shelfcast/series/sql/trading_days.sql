-- Every day from the first valid sale to the last.
-- uses: daily_sales
SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS activity_date
FROM daily_sales
