-- The entry that counts for each product and day. The starting row has no day.
-- uses: catalog_entries
SELECT *
FROM catalog_entries
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, effective_on
    ORDER BY update_id DESC, price DESC NULLS LAST, product_name DESC NULLS LAST,
        category DESC NULLS LAST
) = 1
