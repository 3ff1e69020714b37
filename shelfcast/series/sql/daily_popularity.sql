-- The mean reading per category and day.
-- uses: clean_trends
SELECT associated_category AS category, collection_date AS reading_day,
    avg(popularity_index) AS popularity
FROM clean_trends
WHERE collection_date IS NOT NULL AND popularity_index IS NOT NULL
GROUP BY ALL
