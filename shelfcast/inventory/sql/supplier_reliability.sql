-- uses: order_receipts
WITH mentioned AS (
    SELECT ordered_on AS day FROM supplier_orders
    UNION SELECT unnest(receipts).received_on FROM supplier_orders
), progress AS (
    SELECT purchase_id, received_on,
        sum(units) OVER (PARTITION BY purchase_id ORDER BY received_on) AS so_far
    FROM order_receipts
), due AS (
    SELECT DISTINCT purchase_id, supplier_id, lead_days, (
        SELECT min(received_on) FROM progress
        WHERE purchase_id = o.purchase_id AND so_far >= ordered_units
    ) - ordered_on AS wait
    FROM supplier_orders o
    WHERE cancelled IS NOT TRUE AND ordered_units > 0
        AND ordered_on + lead_days <= (SELECT max(day) FROM mentioned)
)
SELECT supplier_id, count(*) AS due_orders, count(wait) AS completed_orders,
    count(*) FILTER (wait <= lead_days) AS on_time_orders,
    on_time_orders / due_orders AS on_time_share, avg(lead_days) AS mean_promised_days,
    quantile_disc(wait, 0.5)::INT AS median_days, quantile_disc(wait, 0.9)::INT AS p90_days
FROM due GROUP BY supplier_id
