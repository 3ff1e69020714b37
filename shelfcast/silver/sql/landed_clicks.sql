-- The cleaned clicks with the night on which each landed.
SELECT session_id, CAST(click_time AS TIMESTAMP) AS click_timestamp, action_type, user_id,
    product_id, landed_on
FROM click_feed
