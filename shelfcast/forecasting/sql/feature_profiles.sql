-- uses: listed_products, daily_demand
SELECT product_id, count(activity_date) AS gold_rows, coalesce(avg(views), 20) AS mean_views,
    coalesce(avg(cart_adds), 5) AS mean_cart_adds, coalesce(avg(popularity), 50) AS mean_popularity,
    count(activity_date) = 0 AS is_default
FROM listed_products LEFT JOIN daily_demand USING (product_id)
GROUP BY product_id
