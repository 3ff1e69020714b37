-- The cleaned readings with the night on which each landed.
SELECT
    keyword,
    CAST(popularity AS INTEGER) AS popularity_index,
    category AS associated_category,
    CASE
        WHEN regexp_full_match(collected, '-?[0-9]+')
            THEN DATE '1970-01-01' + CAST(floor(CAST(collected AS BIGINT) / 86400) AS INTEGER)
        ELSE CAST(collected AS DATE)
    END AS collection_date,
    landed_on
FROM trend_feed
