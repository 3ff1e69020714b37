-- uses: daily_demand
SELECT activity_date, sum(revenue)::DECIMAL(20, 2) AS revenue FROM daily_demand GROUP BY ALL
