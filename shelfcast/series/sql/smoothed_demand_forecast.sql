-- The effects form a queue whose head belongs to the next day.
-- uses: demand_calendar
WITH RECURSIVE series AS (
    SELECT product_id, list(units_sold::DOUBLE ORDER BY activity_date) AS units,
        max(activity_date) AS last_day
    FROM demand_calendar
    GROUP BY product_id
    HAVING count(*) >= 7
),
states AS (
    SELECT product_id, 7 AS done, list_avg(units[1:7]) AS level,
        [y - list_avg(units[1:7]) FOR y IN units[1:7]] AS effects
    FROM series
    UNION ALL
    SELECT product_id, done + 1, 0.2 * (units[done + 1] - effects[1]) + 0.8 * level AS new_level,
        list_append(effects[2:7], 0.1 * (units[done + 1] - new_level) + 0.9 * effects[1])
    FROM states JOIN series USING (product_id)
    WHERE done < len(units)
)
SELECT product_id, last_day + ahead::INTEGER AS forecast_date, level AS final_level,
    greatest(level + effects[ahead], 0) AS expected_units
FROM (
    SELECT *, unnest(range(1, 8)) AS ahead
    FROM states JOIN series USING (product_id)
    WHERE done = len(units)
)
