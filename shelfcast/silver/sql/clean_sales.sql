-- uses: landed_sales
SELECT * EXCLUDE (landed_on) FROM landed_sales
