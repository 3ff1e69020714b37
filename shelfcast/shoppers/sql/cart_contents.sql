-- The distinct products that each session added.
-- uses: clean_clicks
SELECT DISTINCT session_id, product_id
FROM clean_clicks
WHERE action_type = 'ajout au panier' AND session_id IS NOT NULL AND product_id IS NOT NULL
