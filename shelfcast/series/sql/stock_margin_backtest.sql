-- uses: demand_lag_features
WITH days AS (
    SELECT product_id, greatest(units_sold, 0) AS demand,
        ceil(1.5 * greatest(ceil(units_mean_28), 0))::BIGINT AS target
    FROM demand_lag_features
    WHERE units_mean_28 IS NOT NULL
)
SELECT
    product_id,
    count(*)::INTEGER AS tested_days,
    sum(demand)::BIGINT AS demand_units,
    (count(*) FILTER (demand > target))::INTEGER AS short_days,
    sum(greatest(demand - target, 0))::BIGINT AS short_units,
    sum(greatest(target - demand, 0))::BIGINT AS excess_units,
    1 - short_units / nullif(demand_units, 0) AS fill_rate
FROM days
GROUP BY product_id
