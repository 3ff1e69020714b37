-- uses: landed_sales
SELECT *
FROM landed_sales
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY landed_on DESC, amount DESC, quantity DESC NULLS LAST, sale_date DESC NULLS LAST,
        product_id DESC NULLS LAST
) = 1
