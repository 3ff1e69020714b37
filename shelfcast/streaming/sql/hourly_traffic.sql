-- uses: timely_clicks, product_categories
SELECT category, date_trunc('hour', click_timestamp) AS hour_start,
    count(*) FILTER (action_type = 'visite produit') AS views,
    count(*) FILTER (action_type = 'ajout au panier') AS cart_adds
FROM timely_clicks LEFT JOIN product_categories USING (product_id)
WHERE action_type IN ('visite produit', 'ajout au panier')
GROUP BY ALL
