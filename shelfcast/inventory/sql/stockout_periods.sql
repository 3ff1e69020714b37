-- uses: demand_calendar, stock_figures
WITH warehouses AS (
    SELECT c.product_id, activity_date, warehouse_id, arg_max(on_hand, stock_on) AS today,
        arg_max(on_hand, stock_on) FILTER (stock_on < activity_date) AS yesterday
    FROM demand_calendar c
    JOIN stock_figures f ON f.product_id = c.product_id AND stock_on <= activity_date
    GROUP BY ALL
), days_out AS (
    SELECT product_id, activity_date,
        activity_date - row_number() OVER (PARTITION BY product_id ORDER BY activity_date)::INT AS run
    FROM warehouses GROUP BY product_id, activity_date
    HAVING max(today) <= 0 AND max(yesterday) <= 0
)
SELECT product_id, min(activity_date) AS first_day, max(activity_date) AS last_day,
    count(*)::INT AS out_days,
    max(activity_date) = (SELECT max(activity_date) FROM demand_calendar) AS ongoing,
    sum(views)::BIGINT AS views, sum(cart_adds)::BIGINT AS cart_adds,
    sum(units_sold)::BIGINT AS units_sold
FROM days_out JOIN demand_calendar USING (product_id, activity_date)
GROUP BY product_id, run
