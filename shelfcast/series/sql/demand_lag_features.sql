-- uses: demand_calendar
SELECT
    product_id,
    activity_date,
    units_sold,
    lag(units_sold, 1) OVER days AS units_lag_1,
    lag(units_sold, 7) OVER days AS units_lag_7,
    CASE WHEN count(*) OVER four_weeks = 28 THEN avg(units_sold) OVER four_weeks END
        AS units_mean_28,
    CASE WHEN count(*) OVER four_weeks = 28 THEN stddev_samp(units_sold) OVER four_weeks END
        AS units_stddev_28,
    CASE WHEN count(*) OVER one_week = 7 THEN sum(views) OVER one_week END::BIGINT AS views_7,
    CASE WHEN count(*) OVER one_week = 7 THEN sum(cart_adds) OVER one_week END::BIGINT
        AS cart_adds_7,
    (activity_date - max(activity_date) FILTER (units_sold > 0) OVER all_before)::INTEGER
        AS days_since_sale
FROM demand_calendar
WINDOW
    days AS (PARTITION BY product_id ORDER BY activity_date),
    one_week AS (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    four_weeks AS (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
    all_before AS (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
