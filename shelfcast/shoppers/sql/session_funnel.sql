-- uses: clean_clicks
WITH events AS (
    SELECT *, action_type = 'ajout au panier' AS is_cart,
        min(click_timestamp) FILTER (action_type = 'visite produit')
            OVER (PARTITION BY session_id, product_id) AS first_view
    FROM clean_clicks
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND click_timestamp IS NOT NULL
        AND action_type IN ('visite produit', 'ajout au panier')
),
sessions AS (
    SELECT product_id, first_view, bool_or(is_cart) AS carted,
        min(date_diff('second', first_view, click_timestamp))
            FILTER (is_cart AND click_timestamp >= first_view) AS wait
    FROM events
    GROUP BY session_id, product_id, first_view
)
SELECT product_id, count(first_view) AS viewed_sessions,
    count(*) FILTER (carted) AS carted_sessions, count(wait) AS converted_sessions,
    100 * count(wait) / nullif(count(first_view), 0) AS conversion_pct,
    avg(wait) AS mean_seconds_to_cart
FROM sessions
GROUP BY product_id
