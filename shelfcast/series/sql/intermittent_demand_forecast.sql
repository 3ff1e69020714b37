-- uses: demand_calendar
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY activity_date) AS place
    FROM demand_calendar
),
demands AS (
    SELECT *, place - lag(place, 1, 0) OVER (PARTITION BY product_id ORDER BY place) AS gap
    FROM days
    WHERE units_sold > 0
),
smoothed AS (
    SELECT
        product_id,
        count(*) AS demand_days,
        list_reduce(list(units_sold::DOUBLE ORDER BY place), lambda s, x: 0.1 * x + 0.9 * s)
            AS demand_size,
        list_reduce(list(gap::DOUBLE ORDER BY place), lambda s, x: 0.1 * x + 0.9 * s)
            AS demand_interval
    FROM demands
    GROUP BY product_id
)
SELECT product_id, coalesce(demand_days, 0)::INTEGER AS demand_days, demand_size, demand_interval,
    coalesce(demand_size / demand_interval, 0) AS daily_rate
FROM (SELECT DISTINCT product_id FROM days) LEFT JOIN smoothed USING (product_id)
