-- uses: daily_demand
SELECT category, sum(revenue)::DECIMAL(20, 2) AS revenue,
    100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS share_pct
FROM daily_demand
WHERE category IS NOT NULL
GROUP BY category
