-- uses: daily_demand
SELECT max(activity_date) AS planned_on FROM daily_demand
