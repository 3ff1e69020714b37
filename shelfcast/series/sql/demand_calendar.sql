-- uses: listed_products, trading_days, daily_sales, daily_clicks
WITH grid AS (
    SELECT product_id, unnest((SELECT list(activity_date) FROM trading_days)) AS activity_date
    FROM listed_products
)
SELECT g.*, coalesce(units_sold, 0) AS units_sold, coalesce(revenue, 0) AS revenue,
    coalesce(views, 0) AS views, coalesce(cart_adds, 0) AS cart_adds
FROM grid g
LEFT JOIN daily_sales s ON s.product_id = g.product_id AND sale_day = activity_date
LEFT JOIN daily_clicks c ON c.product_id = g.product_id AND click_day = activity_date
