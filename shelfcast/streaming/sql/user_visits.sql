-- uses: timely_clicks
WITH gaps AS (
    SELECT *,
        click_timestamp - lag(click_timestamp) OVER (PARTITION BY user_id ORDER BY click_timestamp)
            > INTERVAL 30 MINUTE AS starts_visit
    FROM timely_clicks
    WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (starts_visit) OVER (PARTITION BY user_id ORDER BY click_timestamp) AS visit
    FROM gaps
)
SELECT user_id, min(click_timestamp) AS visit_start, max(click_timestamp) AS visit_end,
    count(*) AS click_count, count(*) FILTER (action_type = 'visite produit') AS views,
    count(*) FILTER (action_type = 'ajout au panier') AS cart_adds
FROM numbered
GROUP BY user_id, visit
