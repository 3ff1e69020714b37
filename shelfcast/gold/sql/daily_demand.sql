-- uses: clean_catalog, clean_trends, daily_sales, daily_clicks
WITH product_days AS (
    -- Days with a sale.
    SELECT sale_day AS activity_date, s.product_id, units_sold, revenue, views, cart_adds
    FROM daily_sales s
    LEFT JOIN daily_clicks c ON c.product_id = s.product_id AND click_day = sale_day
    UNION ALL
    -- Undated sales, on each click day.
    SELECT click_day, product_id, units_sold, revenue, views, cart_adds
    FROM daily_clicks JOIN daily_sales USING (product_id)
    WHERE sale_day IS NULL
    UNION ALL
    -- Click days of products that never sold.
    SELECT click_day, product_id, 0, 0, views, cart_adds
    FROM daily_clicks ANTI JOIN daily_sales USING (product_id)
)
SELECT
    activity_date,
    product_id,
    product_name,
    category,
    price AS unit_price,
    coalesce(units_sold, 0) AS units_sold,
    revenue,
    coalesce(views, 0) AS views,
    coalesce(cart_adds, 0) AS cart_adds,
    coalesce(popularity_index, 50) AS popularity
FROM product_days
JOIN clean_catalog USING (product_id)
LEFT JOIN clean_trends ON associated_category = category AND collection_date = activity_date
WHERE activity_date IS NOT NULL
