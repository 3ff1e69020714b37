-- The report that counts for each product, warehouse and day.
SELECT product_id, warehouse_id, stock_on, arg_max(on_hand, report_id)::BIGINT AS on_hand
FROM stock_levels WHERE on_hand IS NOT NULL GROUP BY ALL
