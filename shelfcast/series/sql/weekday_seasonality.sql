-- uses: category_units
SELECT category, isodow(activity_date)::INTEGER AS weekday_no, count(*)::INTEGER AS day_count,
    avg(units) AS mean_units, avg(units) / nullif(any_value(overall), 0) AS seasonal_index
FROM (SELECT *, avg(units) OVER (PARTITION BY category) AS overall FROM category_units)
GROUP BY category, weekday_no
