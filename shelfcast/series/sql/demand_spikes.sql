-- uses: demand_calendar
WITH baselines AS (
    SELECT product_id, activity_date, units_sold,
        avg(units_sold) OVER four_weeks AS baseline_mean,
        stddev_samp(units_sold) OVER four_weeks AS baseline_stddev,
        count(*) OVER four_weeks AS days,
        sum(units_sold) OVER four_weeks AS units,
        sum(units_sold::HUGEINT * units_sold) OVER four_weeks AS squares
    FROM demand_calendar
    WINDOW four_weeks AS (
        PARTITION BY product_id ORDER BY activity_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (days, units, squares),
    (units_sold - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM baselines
WHERE days = 28 AND units_sold >= 5 AND 28 * units_sold > units
    AND 27 * (28 * units_sold - units) * (28 * units_sold - units)
        > 9 * 28 * (28 * squares - units * units)
