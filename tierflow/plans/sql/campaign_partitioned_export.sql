-- The whole campaign export read back.
SELECT * FROM campaign_responses
