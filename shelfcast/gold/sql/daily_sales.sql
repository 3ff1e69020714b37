-- uses: clean_sales
SELECT CAST(sale_date AS DATE) AS sale_day, product_id, sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DECIMAL(20, 2) AS revenue
FROM clean_sales
GROUP BY ALL
