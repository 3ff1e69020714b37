-- uses: landed_trends
SELECT * EXCLUDE (landed_on) FROM landed_trends
