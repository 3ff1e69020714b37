-- uses: catalog_changes
SELECT product_id, product_name, category, price, update_id
FROM catalog_changes
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY effective_on DESC NULLS LAST) = 1
    AND NOT delisted
