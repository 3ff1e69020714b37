-- uses: clean_sales, catalog_history
SELECT
    s.*,
    price AS list_price,
    (amount - quantity::DECIMAL(20, 0) * price)::DECIMAL(20, 2) AS difference,
    CASE WHEN difference < 0 THEN 'under' WHEN difference > 0 THEN 'over' ELSE 'unchecked' END
        AS status
FROM clean_sales s
LEFT JOIN catalog_history h
    ON h.product_id = s.product_id
    AND sale_date::DATE >= coalesce(valid_from, DATE '-infinity')
    AND sale_date::DATE < coalesce(valid_to, DATE 'infinity')
WHERE difference IS DISTINCT FROM 0
