-- uses: listed_products, clean_sales
WITH products AS (
    SELECT product_id, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM listed_products LEFT JOIN clean_sales USING (product_id)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER () AS overall
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, so_far / nullif(overall, 0) AS cumulative_share,
    CASE
        WHEN so_far - revenue < overall * 0.80 THEN 'A'
        WHEN so_far - revenue < overall * 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
