-- uses: order_matrix, plan_day, stock_figures, open_orders
WITH warehouses AS (
    SELECT product_id, warehouse_id, greatest(arg_max(on_hand, stock_on), 0) AS on_hand
    FROM stock_figures WHERE stock_on <= (FROM plan_day) GROUP BY ALL
), positions AS (
    SELECT DISTINCT product_id, target_stock,
        (SELECT sum(on_hand) FROM warehouses WHERE product_id = m.product_id)::BIGINT AS on_hand,
        (
            SELECT coalesce(sum(open_units), 0) FROM open_orders WHERE product_id = m.product_id
        )::BIGINT AS open_units
    FROM order_matrix m
)
SELECT *, greatest(target_stock - coalesce(on_hand, 0) - open_units, 0) AS order_units
FROM positions
