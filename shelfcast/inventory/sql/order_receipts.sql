-- Every complete receipt of every distinct order.
SELECT * FROM (
    SELECT purchase_id, product_id, unnest(receipts, recursive := true)
    FROM (SELECT DISTINCT * FROM supplier_orders)
)
WHERE received_on IS NOT NULL AND units IS NOT NULL
