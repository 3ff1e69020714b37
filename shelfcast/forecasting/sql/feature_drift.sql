-- uses: daily_demand
WITH cells AS (
    SELECT feature, cell,
        activity_date > (SELECT max(activity_date) FROM daily_demand) - 7 AS is_recent
    FROM daily_demand UNPIVOT (cell FOR feature IN (views, cart_adds, popularity, units_sold))
),
earlier AS (
    SELECT DISTINCT feature, cell, count(*) OVER (PARTITION BY feature ORDER BY cell) AS so_far,
        count(*) OVER (PARTITION BY feature) AS everything
    FROM cells
    WHERE NOT is_recent
),
deciles AS (
    SELECT feature, min(cell) AS cut
    FROM (SELECT *, unnest(range(1, 10)) AS tenths FROM earlier)
    WHERE 10 * so_far >= tenths * everything
    GROUP BY feature, tenths
),
cuts AS (SELECT feature, list(DISTINCT cut) AS points FROM deciles GROUP BY feature),
weights AS (
    SELECT feature, len([point FOR point IN points IF point < cell]) AS bin,
        (NOT is_recent)::DOUBLE AS old, is_recent::DOUBLE AS new
    FROM cells JOIN cuts USING (feature)
    UNION ALL
    SELECT feature, unnest(range(len(points) + 1)), 0.5, 0.5 FROM cuts
),
shares AS (
    SELECT feature, sum(old) / sum(sum(old)) OVER (PARTITION BY feature) AS old_share,
        sum(new) / sum(sum(new)) OVER (PARTITION BY feature) AS new_share
    FROM weights
    GROUP BY feature, bin
)
SELECT
    feature,
    count(*)::INTEGER AS bins,
    (SELECT avg(cell) FROM cells WHERE feature = s.feature AND NOT is_recent) AS earlier_mean,
    (SELECT avg(cell) FROM cells WHERE feature = s.feature AND is_recent) AS recent_mean,
    sum((new_share - old_share) * ln(new_share / old_share)) AS psi
FROM shares s
GROUP BY feature
