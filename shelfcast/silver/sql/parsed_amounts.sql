-- Every raw sale, with whether its amount is a number and that number in cents if it fits.
SELECT *, CASE WHEN is_number THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(10, 2)) END AS money
FROM (
    SELECT *,
        regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AS is_number
    FROM sales_feed
)
