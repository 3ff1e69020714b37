-- uses: listed_products, clean_sales, clean_clicks
WITH sightings AS (
    SELECT product_id, sale_date::DATE AS day, amount FROM clean_sales
    UNION ALL
    SELECT product_id, click_timestamp::DATE, NULL FROM clean_clicks
)
SELECT
    product_id,
    count(amount) AS sale_rows,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
    count(*) - count(amount) AS click_rows,
    min(day) AS first_day,
    max(day) AS last_day,
    (
        SELECT min(p.product_id) FROM listed_products p
        WHERE translate(
            trim(p.product_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) = translate(
            trim(s.product_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        )
    ) AS likely_id
FROM sightings s ANTI JOIN listed_products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
