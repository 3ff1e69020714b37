-- uses: catalog_history, stock_figures, order_receipts
WITH report AS (
    SELECT max(stock_on) FROM stock_levels
), stock AS (
    SELECT product_id, sum(on_hand) AS on_hand FROM (
        SELECT product_id, warehouse_id, greatest(arg_max(on_hand, stock_on), 0) AS on_hand
        FROM stock_figures GROUP BY ALL
    ) GROUP BY ALL
), lots AS (
    SELECT product_id, received_on, sum(units) AS lot,
        sum(sum(units)) OVER (PARTITION BY product_id ORDER BY received_on DESC) AS since
    FROM order_receipts WHERE units > 0 AND received_on <= (FROM report)
    GROUP BY product_id, received_on
), held AS (
    SELECT product_id, received_on, least(lot, on_hand - (since - lot)) AS units
    FROM stock JOIN lots USING (product_id)
    UNION ALL
    SELECT product_id, NULL, on_hand - coalesce(sum(lot), 0)
    FROM stock LEFT JOIN lots USING (product_id) GROUP BY product_id, on_hand
), prices AS (
    SELECT product_id, last(price ORDER BY version_no) AS price FROM catalog_history GROUP BY ALL
)
SELECT product_id, received_on, ((FROM report) - received_on)::INT AS age_days,
    units::BIGINT AS units, (units::BIGINT * price)::DECIMAL(20, 2) AS list_value
FROM held JOIN prices USING (product_id) WHERE units > 0
