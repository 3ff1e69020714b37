-- uses: catalog_history, trading_days, daily_sales
WITH days AS (
    SELECT later.product_id, later.valid_from AS changed_on, earlier.price AS old_price,
        later.price AS new_price, activity_date, coalesce(units_sold, 0) AS units
    FROM catalog_history earlier
    JOIN catalog_history later
        ON later.product_id = earlier.product_id AND later.valid_from = earlier.valid_to
    JOIN trading_days
        ON activity_date >= greatest(earlier.valid_from, later.valid_from - 28)
        AND activity_date < least(later.valid_to, later.valid_from + 28)
    LEFT JOIN daily_sales s ON s.product_id = later.product_id AND sale_day = activity_date
    WHERE earlier.price <> later.price
),
changes AS (
    SELECT
        * EXCLUDE (activity_date, units),
        (count(*) FILTER (activity_date < changed_on))::INTEGER AS days_before,
        (count(*) FILTER (activity_date >= changed_on))::INTEGER AS days_after,
        avg(units) FILTER (activity_date < changed_on) AS units_before,
        avg(units) FILTER (activity_date >= changed_on) AS units_after
    FROM days
    GROUP BY ALL
)
SELECT *,
    ((units_after - units_before) / nullif(units_after + units_before, 0))
        / ((new_price - old_price) / nullif(new_price + old_price, 0)) AS elasticity
FROM changes
WHERE days_before > 0 AND days_after > 0
