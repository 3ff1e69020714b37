-- uses: parsed_amounts
SELECT * EXCLUDE (is_number, money),
    CASE
        WHEN coalesce(trim(amount, ' '), '') = '' THEN 'missing'
        WHEN NOT is_number THEN 'not_a_number'
        WHEN money IS NULL THEN 'too_large'
        ELSE 'not_positive'
    END AS reason
FROM parsed_amounts
WHERE money IS NULL OR money <= 0
