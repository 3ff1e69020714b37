-- uses: products_carted_together, cart_contents
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM products_carted_together
    WHERE shared_carts * (SELECT count(DISTINCT session_id) FROM cart_contents)
        > 2 * carts_a * carts_b
),
reachable AS (
    SELECT product_id, partner FROM links
    UNION
    SELECT r.product_id, l.partner FROM reachable r JOIN links l ON l.product_id = r.partner
)
SELECT product_id, min(partner) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE product_id = r.product_id) AS links
FROM reachable r
GROUP BY product_id
