-- uses: clean_sales, clean_clicks
SELECT s.* EXCLUDE (sale_no), c.session_id, c.click_timestamp AS cart_time
FROM (SELECT *, row_number() OVER () AS sale_no FROM clean_sales) s
LEFT JOIN (
    SELECT * FROM clean_clicks WHERE action_type = 'ajout au panier' AND session_id IS NOT NULL
) c
    ON c.product_id = s.product_id
    AND click_timestamp BETWEEN sale_date - INTERVAL 300 SECOND AND sale_date
QUALIFY row_number() OVER (PARTITION BY sale_no ORDER BY click_timestamp DESC, session_id) = 1
