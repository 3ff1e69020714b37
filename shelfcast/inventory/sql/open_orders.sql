-- uses: plan_day, order_receipts
SELECT product_id, ordered_on + lead_days AS due_on,
    greatest(coalesce(ordered_units, 0) - (
        SELECT coalesce(sum(units), 0) FROM order_receipts r
        WHERE r.purchase_id = o.purchase_id AND received_on <= (FROM plan_day)
    ), 0) AS open_units
FROM (SELECT DISTINCT * FROM supplier_orders) o
WHERE ordered_on <= (FROM plan_day) AND cancelled IS NOT TRUE
