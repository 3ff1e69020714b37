-- uses: catalog_changes
WITH periods AS (
    SELECT *,
        lead(effective_on) OVER in_time AS ends_on,
        row_number() OVER in_time AS place,
        row_number() OVER (
            PARTITION BY product_id, product_name, category, price, delisted
            ORDER BY effective_on NULLS FIRST
        ) AS place_among_equals
    FROM catalog_changes
    WINDOW in_time AS (PARTITION BY product_id ORDER BY effective_on NULLS FIRST)
)
SELECT
    product_id,
    CAST(row_number() OVER (PARTITION BY product_id ORDER BY min(place)) AS INTEGER) AS version_no,
    product_name,
    category,
    price,
    first(effective_on ORDER BY place) AS valid_from,
    last(ends_on ORDER BY place) AS valid_to
FROM periods
WHERE NOT delisted
GROUP BY product_id, product_name, category, price, place - place_among_equals
