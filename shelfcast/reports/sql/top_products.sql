-- uses: daily_demand
WITH weekly AS (
    SELECT category, date_trunc('week', activity_date)::DATE AS week_start, product_id,
        sum(revenue)::DECIMAL(20, 2) AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM daily_demand
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT
    category,
    week_start,
    row_number() OVER (PARTITION BY category, week_start ORDER BY revenue DESC, product_id)::INTEGER
        AS revenue_rank,
    product_id,
    revenue,
    units_sold,
    100 * revenue / sum(revenue) OVER (PARTITION BY category, week_start) AS share_pct
FROM weekly
WHERE revenue > 0
QUALIFY revenue_rank <= 10
