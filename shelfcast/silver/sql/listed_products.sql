-- uses: clean_catalog
SELECT DISTINCT product_id FROM clean_catalog WHERE product_id IS NOT NULL
