-- uses: catalog_entries
SELECT product_id, product_name, category, price FROM catalog_entries WHERE update_id IS NULL
