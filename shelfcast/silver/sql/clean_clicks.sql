-- uses: landed_clicks
SELECT * EXCLUDE (landed_on) FROM landed_clicks
