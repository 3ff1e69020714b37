-- uses: daily_demand
SELECT
    ['category_week', 'category', 'week', 'total'][grouping(category, week_start) + 1] AS grain,
    category,
    week_start,
    sum(revenue)::DECIMAL(20, 2) AS revenue,
    sum(units_sold)::BIGINT AS units_sold,
    sum(views)::BIGINT AS views,
    sum(cart_adds)::BIGINT AS cart_adds,
    count(DISTINCT product_id) AS products
FROM (SELECT *, date_trunc('week', activity_date)::DATE AS week_start FROM daily_demand)
GROUP BY CUBE (category, week_start)
HAVING count(*) > 0
