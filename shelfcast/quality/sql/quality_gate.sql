-- uses: parsed_amounts
SELECT 'raw' AS stage, count(*) AS checked_rows, count(*) FILTER (money IS NULL) AS null_amounts,
    count(*) FILTER (money <= 0) AS non_positive_amounts,
    count(*) FILTER (money > 0) = count(*) AS passed
FROM parsed_amounts
UNION ALL
SELECT 'silver', count(*), 0, 0, true FROM parsed_amounts WHERE money > 0
