-- uses: active_products, daily_demand
WITH horizon AS (
    SELECT (SELECT max(activity_date) FROM daily_demand) + unnest(range(1, 8))::INTEGER
        AS forecast_date, *
    FROM active_products
),
estimates AS (
    SELECT *, (
        SELECT coalesce(avg(units_sold), 0) FROM daily_demand
        WHERE product_id = h.product_id AND isodow(activity_date) = isodow(forecast_date)
    ) AS expected_units
    FROM horizon h
)
SELECT *, greatest(ceil(expected_units), 0)::BIGINT AS predicted_units,
    ceil(1.5 * predicted_units)::BIGINT AS target_stock
FROM estimates
