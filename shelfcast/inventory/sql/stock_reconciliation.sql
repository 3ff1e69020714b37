-- uses: demand_calendar, stock_figures, order_receipts
WITH counts AS (
    SELECT f.product_id, stock_on, sum(on_hand)::BIGINT AS closing_units
    FROM stock_figures f
    JOIN demand_calendar c ON c.product_id = f.product_id AND activity_date = stock_on
    GROUP BY f.product_id, stock_on
    HAVING count(*) = (
        SELECT count(DISTINCT warehouse_id) FROM stock_figures WHERE product_id = f.product_id
    )
), pairs AS (
    SELECT *, lag(stock_on) OVER w AS previous_on, lag(closing_units) OVER w AS opening_units
    FROM counts WINDOW w AS (PARTITION BY product_id ORDER BY stock_on)
), compared AS (
    SELECT product_id, stock_on, previous_on, opening_units,
        (
            SELECT coalesce(sum(units), 0) FROM order_receipts
            WHERE product_id = p.product_id AND received_on BETWEEN previous_on + 1 AND stock_on
        )::BIGINT AS received_units,
        (
            SELECT coalesce(sum(units_sold), 0) FROM demand_calendar
            WHERE product_id = p.product_id AND activity_date BETWEEN previous_on + 1 AND stock_on
        )::BIGINT AS units_sold,
        closing_units
    FROM pairs p
)
SELECT *, closing_units - opening_units - received_units + units_sold AS unexplained_units
FROM compared WHERE unexplained_units <> 0
