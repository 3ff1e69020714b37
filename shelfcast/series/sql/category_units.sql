-- Units per category and calendar day.
-- uses: demand_calendar, product_categories
SELECT category, activity_date, sum(units_sold) AS units
FROM demand_calendar JOIN product_categories USING (product_id)
GROUP BY ALL
