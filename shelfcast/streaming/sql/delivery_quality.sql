-- uses: parsed_amounts
SELECT
    landed_on,
    count(*) AS checked_rows,
    count(*) FILTER (money IS NULL) AS null_amounts,
    count(*) FILTER (money <= 0) AS non_positive_amounts,
    coalesce(sum(money) FILTER (money > 0), 0)::DECIMAL(20, 2) AS valid_revenue,
    (null_amounts + non_positive_amounts) / checked_rows AS rejected_share,
    10 * (null_amounts + non_positive_amounts) > checked_rows AS alert
FROM parsed_amounts
GROUP BY landed_on
