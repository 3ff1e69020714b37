-- uses: clean_clicks
SELECT
    CAST(click_timestamp AS DATE) AS click_day,
    product_id,
    count(*) FILTER (action_type = 'visite produit') AS views,
    count(*) FILTER (action_type = 'ajout au panier') AS cart_adds
FROM clean_clicks
GROUP BY ALL
