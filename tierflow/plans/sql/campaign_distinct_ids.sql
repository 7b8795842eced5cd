-- Distinct customer IDs, all NULL IDs counting as one.
SELECT count(DISTINCT ID) + coalesce(max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END), 0) AS distinct_ids FROM campaign_responses
