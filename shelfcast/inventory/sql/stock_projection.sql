-- uses: baseline_forecast, net_order_plan, open_orders, plan_day
WITH RECURSIVE days AS (
    SELECT DISTINCT product_id, forecast_date, predicted_units, (
        SELECT coalesce(sum(open_units), 0) FROM open_orders
        WHERE product_id = f.product_id AND due_on = forecast_date
    )::BIGINT AS arriving_units
    FROM baseline_forecast f
), walk(product_id, forecast_date, closing_units, short_units) AS (
    SELECT product_id, (FROM plan_day), on_hand, 0::BIGINT
    FROM net_order_plan WHERE on_hand IS NOT NULL
    UNION ALL
    SELECT d.product_id, d.forecast_date,
        greatest(closing_units + arriving_units - predicted_units, 0),
        greatest(predicted_units - closing_units - arriving_units, 0)
    FROM walk w JOIN days d ON d.product_id = w.product_id AND d.forecast_date = w.forecast_date + 1
)
SELECT *, min(forecast_date) FILTER (short_units > 0) OVER (PARTITION BY product_id) AS runout_date
FROM days JOIN walk USING (product_id, forecast_date)
