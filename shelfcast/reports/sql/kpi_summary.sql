-- uses: daily_demand
SELECT *,
    format('{:,.2f} €', revenue) AS revenue_label,
    format('{:,} pcs', units_sold) AS units_label,
    format('{:,} clics', views) AS views_label,
    format('{:.2f} %', cart_rate) AS rate_label
FROM (
    SELECT
        coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue,
        coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
        coalesce(sum(views), 0)::BIGINT AS views,
        coalesce(100 * sum(cart_adds) / nullif(sum(views), 0), 0) AS cart_rate
    FROM daily_demand
)
