-- uses: clean_catalog, trading_days, daily_popularity
WITH grid AS (
    SELECT category, unnest((SELECT list(activity_date) FROM trading_days)) AS activity_date
    FROM (SELECT DISTINCT category FROM clean_catalog WHERE category IS NOT NULL)
)
SELECT g.*, coalesce(popularity, 50) AS popularity,
    CASE
        WHEN reading_day = activity_date THEN 'observed'
        WHEN reading_day < activity_date THEN 'carried'
        ELSE 'default'
    END AS origin,
    reading_day
FROM grid g
LEFT JOIN daily_popularity p
    ON p.category = g.category AND reading_day BETWEEN activity_date - 7 AND activity_date
QUALIFY row_number() OVER (PARTITION BY g.category, activity_date ORDER BY reading_day DESC) = 1
