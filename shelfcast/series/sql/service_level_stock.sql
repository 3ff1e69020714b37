-- uses: demand_calendar
WITH runs AS (
    SELECT product_id, (sum(units_sold) OVER one_week)::BIGINT AS units
    FROM demand_calendar
    WINDOW one_week AS (PARTITION BY product_id ORDER BY activity_date ROWS 6 PRECEDING)
    QUALIFY count(*) OVER one_week = 7
),
described AS (
    SELECT *,
        100 * count(*) OVER (product ORDER BY units) >= 95 * count(*) OVER product AS covers,
        greatest(ceil(3 * sum(units) OVER product / (2 * count(*) OVER product)), 0)::BIGINT AS flat
    FROM runs
    WINDOW product AS (PARTITION BY product_id)
)
SELECT product_id, count(*)::INTEGER AS windows, avg(units) AS mean_week_units,
    greatest(min(units) FILTER (covers), 0) AS service_stock, any_value(flat) AS flat_stock,
    count(*) FILTER (units <= flat) / count(*) AS flat_service
FROM described
GROUP BY product_id
