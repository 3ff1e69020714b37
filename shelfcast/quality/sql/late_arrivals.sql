-- uses: landed_sales, landed_clicks, landed_trends
WITH arrivals AS (
    SELECT 'sales' AS feed, landed_on - sale_date::DATE - 1 AS delay FROM landed_sales
    UNION ALL
    SELECT 'clicks', landed_on - click_timestamp::DATE - 1 FROM landed_clicks
    UNION ALL
    SELECT 'trends', landed_on - collection_date - 1 FROM landed_trends
),
shares AS (
    SELECT *, cume_dist() OVER (PARTITION BY feed, delay IS NULL ORDER BY delay) AS share
    FROM arrivals
)
SELECT feed, delay::INTEGER AS delay_days, count(*) AS row_count,
    max(share) FILTER (delay IS NOT NULL) AS arrived_share
FROM shares
GROUP BY ALL
