-- uses: clean_catalog, clean_sales, clean_trends
SELECT * FROM (
    SELECT 'catalog' AS feed, product_id AS key_text, NULL::DATE AS key_day, count(*) AS copies,
        count(DISTINCT (product_name, category, price)) AS versions
    FROM clean_catalog GROUP BY product_id
    UNION ALL
    SELECT 'sales', order_id, NULL, count(*),
        count(DISTINCT (sale_date, product_id, quantity, amount))
    FROM clean_sales GROUP BY order_id
    UNION ALL
    SELECT 'trends', associated_category, collection_date, count(*),
        count(DISTINCT (keyword, popularity_index))
    FROM clean_trends WHERE collection_date IS NOT NULL
    GROUP BY associated_category, collection_date
)
WHERE key_text IS NOT NULL AND copies > 1
