-- uses: timely_clicks
SELECT * EXCLUDE (landed_on), min(landed_on) AS first_landed_on FROM timely_clicks GROUP BY ALL
