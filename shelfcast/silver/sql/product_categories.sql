-- uses: clean_catalog
SELECT DISTINCT product_id, category
FROM clean_catalog
WHERE product_id IS NOT NULL AND category IS NOT NULL
