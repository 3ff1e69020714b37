-- uses: category_units, daily_popularity
SELECT u.category, lag_days, count(popularity) AS pairs,
    CASE WHEN count(DISTINCT popularity) > 1
        AND count(DISTINCT units) FILTER (popularity IS NOT NULL) > 1
        THEN corr(units, popularity)
    END AS correlation
FROM (SELECT *, unnest(range(8))::INTEGER AS lag_days FROM category_units) u
LEFT JOIN daily_popularity p ON p.category = u.category AND reading_day = activity_date - lag_days
GROUP BY u.category, lag_days
