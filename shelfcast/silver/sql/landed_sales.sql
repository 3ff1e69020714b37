-- The valid sales with the night on which each landed.
-- uses: parsed_amounts
SELECT
    nullif(order_id, '') AS order_id,
    CAST(nullif(sale_time, '') AS TIMESTAMP) AS sale_date,
    nullif(product_id, '') AS product_id,
    CAST(nullif(quantity, '') AS INTEGER) AS quantity,
    money AS amount,
    landed_on
FROM parsed_amounts
WHERE money > 0
