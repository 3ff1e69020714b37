-- uses: demand_calendar
SELECT
    product_id,
    count(units)::INTEGER AS demand_days,
    count(*) / nullif(count(units), 0) AS mean_interval,
    var_pop(units) / avg(units) ** 2 AS size_variation,
    CASE
        WHEN demand_days = 0 THEN 'none'
        WHEN mean_interval > 1.32 AND size_variation > 0.49 THEN 'lumpy'
        WHEN mean_interval > 1.32 THEN 'intermittent'
        WHEN size_variation > 0.49 THEN 'erratic'
        ELSE 'smooth'
    END AS pattern
FROM (SELECT product_id, CASE WHEN units_sold > 0 THEN units_sold END AS units FROM demand_calendar)
GROUP BY product_id
