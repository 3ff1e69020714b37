-- uses: clean_sales
WITH sold AS (
    SELECT product_id, date_trunc('week', sale_date)::DATE AS week_start, sale_date, quantity
    FROM clean_sales
    WHERE quantity > 0
),
targets AS (
    SELECT product_id, week_start + 7 AS week_start,
        ceil(1.5 * sum(quantity))::BIGINT AS target_stock
    FROM sold
    GROUP BY product_id, sold.week_start
),
running AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_id, week_start ORDER BY sale_date) AS so_far
    FROM sold
)
SELECT product_id, week_start, target_stock, min(sale_date) AS alert_time,
    min(so_far)::BIGINT AS units_at_alert, max(so_far)::BIGINT AS week_units
FROM running JOIN targets USING (product_id, week_start)
WHERE so_far > target_stock
GROUP BY ALL
