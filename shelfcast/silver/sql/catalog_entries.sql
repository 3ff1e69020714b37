-- The cleaned starting rows, which have no update_id, together with the cleaned updates.
WITH entries AS (
    SELECT *, trim(nullif(product_name, ''), ' ') AS trimmed
    FROM (SELECT * FROM catalog_feed UNION ALL BY NAME SELECT * FROM catalog_updates)
)
SELECT
    nullif(product_id, '') AS product_id,
    upper(substr(trimmed, 1, 1)) || lower(substr(trimmed, 2)) AS product_name,
    nullif(category, '') AS category,
    CAST(trim(nullif(price, ''), ' ') AS DECIMAL(10, 2)) AS price,
    coalesce(delisted, false) AS delisted,
    effective_on,
    update_id
FROM entries
