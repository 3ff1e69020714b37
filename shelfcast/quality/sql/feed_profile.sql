WITH cells AS (
    SELECT 'catalog_feed' AS table_name, column_name, cell FROM catalog_feed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (product_id, product_name, category, price))
    UNION ALL
    SELECT 'sales_feed', column_name, cell FROM sales_feed
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (order_id, sale_time, product_id, quantity, amount)
    )
    UNION ALL
    SELECT 'click_feed', column_name, cell FROM click_feed
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (session_id, click_time, action_type, user_id, product_id)
    )
    UNION ALL
    SELECT 'trend_feed', column_name, cell FROM trend_feed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (keyword, popularity, collected, category))
),
counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS frequency FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) AS total_rows,
    count(*) FILTER (cell IS NULL) AS null_values,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_values,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY frequency DESC, cell) AS top_value,
    max(frequency) AS top_count
FROM counted
GROUP BY ALL
