-- uses: clean_catalog, daily_sales, daily_clicks, daily_demand
WITH products AS (SELECT product_id FROM daily_sales UNION SELECT product_id FROM daily_clicks),
sums AS (
    SELECT
        product_id,
        (SELECT count(*) FROM clean_catalog WHERE product_id = p.product_id) AS catalog_rows,
        (
            SELECT coalesce(sum(revenue), 0) FROM daily_sales
            WHERE product_id IS NOT DISTINCT FROM p.product_id
        )::DECIMAL(20, 2) AS silver_revenue,
        (
            SELECT coalesce(sum(revenue), 0) FROM daily_sales
            WHERE product_id IS NOT DISTINCT FROM p.product_id AND sale_day IS NULL
        )::DECIMAL(20, 2) AS undated_revenue,
        (
            SELECT coalesce(sum(revenue), 0) FROM daily_demand WHERE product_id = p.product_id
        )::DECIMAL(20, 2) AS gold_revenue,
        (
            SELECT coalesce(sum(views), 0) FROM daily_clicks
            WHERE product_id IS NOT DISTINCT FROM p.product_id
        )::BIGINT AS silver_views,
        (
            SELECT coalesce(sum(views), 0)
            FROM daily_clicks c
            ANTI JOIN daily_sales s
                ON s.product_id IS NOT DISTINCT FROM c.product_id AND sale_day = click_day
            WHERE c.product_id IS NOT DISTINCT FROM p.product_id AND click_day IS NOT NULL
        )::BIGINT AS unsold_day_views,
        (
            SELECT coalesce(sum(views), 0) FROM daily_demand WHERE product_id = p.product_id
        )::BIGINT AS gold_views
    FROM products p
)
SELECT *, gold_revenue = silver_revenue AND gold_views = silver_views AS balanced FROM sums
