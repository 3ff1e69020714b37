-- uses: clean_clicks
WITH user_days AS (
    SELECT
        user_id,
        click_timestamp::DATE AS click_day,
        count(*) FILTER (action_type = 'visite produit') AS views,
        count(DISTINCT product_id) FILTER (action_type = 'visite produit') AS products,
        count(DISTINCT session_id) FILTER (action_type = 'visite produit') AS sessions,
        count(*) FILTER (action_type = 'ajout au panier') AS cart_adds
    FROM clean_clicks
    WHERE click_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (cart_adds), views / sum(views) OVER (PARTITION BY click_day) AS day_share
FROM user_days
QUALIFY user_id IS NOT NULL AND views >= 100 AND cart_adds = 0
