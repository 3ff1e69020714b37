-- uses: cart_contents
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS carts FROM cart_contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_carts,
    a.carts AS carts_a, b.carts AS carts_b,
    count(*) * (SELECT count(DISTINCT session_id) FROM items) / (a.carts * b.carts) AS lift
FROM items a JOIN items b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.carts, b.carts
HAVING count(*) >= 3
