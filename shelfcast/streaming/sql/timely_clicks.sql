-- Dated clicks that landed at most three days after their own day.
-- uses: landed_clicks
SELECT * FROM landed_clicks WHERE landed_on - click_timestamp::DATE <= 3
