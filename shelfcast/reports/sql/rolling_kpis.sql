-- uses: daily_demand
WITH days AS (
    SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE
        AS day
    FROM daily_demand
),
windows AS (
    SELECT
        day AS activity_date,
        coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue,
        coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
        coalesce(sum(views), 0)::BIGINT AS views,
        coalesce(100 * sum(cart_adds) / nullif(sum(views), 0), 0) AS cart_rate
    FROM days LEFT JOIN daily_demand g ON g.activity_date BETWEEN day - 29 AND day
    GROUP BY day
)
SELECT *,
    CASE WHEN row_number() OVER in_time >= 60
        THEN 100 * (revenue - lag(revenue, 30) OVER in_time)
            / nullif(lag(revenue, 30) OVER in_time, 0)
    END AS revenue_growth_pct
FROM windows
WINDOW in_time AS (ORDER BY activity_date)
