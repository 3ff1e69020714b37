-- uses: kpi_summary, revenue_by_day, revenue_by_category, forecast_by_day, order_matrix
WITH complete AS (
    SELECT 'kpi_summary' AS report, count(*) AS size, sum(revenue) AS total
    FROM kpi_summary
    WHERE EXISTS (FROM revenue_by_day)
    UNION ALL
    SELECT 'revenue_by_day', count(*), sum(revenue) FROM revenue_by_day
    UNION ALL
    SELECT 'revenue_by_category', count(*), sum(revenue) FROM revenue_by_category
    UNION ALL
    SELECT 'forecast_by_day', count(*), sum(predicted_units) FILTER (category IS NULL)
    FROM forecast_by_day
    UNION ALL
    SELECT 'order_matrix', count(*), sum(predicted_units) FROM order_matrix
),
states AS (
    SELECT *,
        state = 'complete'
            OR (state = 'no_forecast' AND report NOT IN ('forecast_by_day', 'order_matrix'))
            AS shown
    FROM (SELECT unnest(['complete', 'no_forecast', 'no_gold']) AS state, * FROM complete)
)
SELECT state, report, if(shown, size, 0) AS row_count,
    if(shown, coalesce(total, 0), 0)::DECIMAL(20, 2) AS total
FROM states
