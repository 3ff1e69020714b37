-- uses: timely_clicks
SELECT v.session_id, v.product_id, v.click_timestamp AS view_time,
    min(c.click_timestamp) AS cart_time
FROM timely_clicks v
LEFT JOIN (SELECT * FROM timely_clicks WHERE action_type = 'ajout au panier') c
    ON c.session_id = v.session_id AND c.product_id = v.product_id
    AND c.click_timestamp BETWEEN v.click_timestamp AND v.click_timestamp + INTERVAL 600 SECOND
WHERE v.action_type = 'visite produit' AND v.session_id IS NOT NULL AND v.product_id IS NOT NULL
GROUP BY ALL
