-- Per UTC landing date and reason: rejected landed rows and distinct replies.
WITH landed AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
         WHEN json_type(CAST(body AS JSON), '$.location') = 'OBJECT'
              AND json_type(CAST(body AS JSON), '$.current') = 'OBJECT' THEN 'accepted'
         ELSE 'error_document' END AS outcome
  FROM weather_responses
),
accepted AS (
  SELECT *, CAST(body AS JSON) AS j FROM landed WHERE outcome = 'accepted'
)
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date, outcome AS reason, count(*) AS n_rows,
       count(DISTINCT response_id) AS n_replies
FROM landed WHERE outcome <> 'accepted'
GROUP BY CAST(landed_at AT TIME ZONE 'UTC' AS DATE), outcome
