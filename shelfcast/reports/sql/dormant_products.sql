-- uses: listed_products, daily_sales, daily_clicks
WITH products AS (
    SELECT product_id, max(sale_day) AS last_sale_day,
        (SELECT max(sale_day) FROM daily_sales) AS last_day
    FROM listed_products LEFT JOIN daily_sales USING (product_id)
    GROUP BY product_id
)
SELECT p.product_id, last_sale_day, (last_day - last_sale_day)::INTEGER AS idle_days,
    coalesce(sum(views), 0)::BIGINT AS recent_views,
    coalesce(sum(cart_adds), 0)::BIGINT AS recent_cart_adds
FROM products p
LEFT JOIN daily_clicks c
    ON c.product_id = p.product_id AND click_day BETWEEN last_day - 27 AND last_day
WHERE last_day IS NOT NULL AND (last_sale_day IS NULL OR last_day - last_sale_day >= 28)
GROUP BY ALL
