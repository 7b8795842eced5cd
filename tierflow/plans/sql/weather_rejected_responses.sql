-- Landed weather replies that cannot become observations, with the reason.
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
SELECT response_id, location_id, http_status, landed_at, outcome AS reason
FROM landed WHERE outcome <> 'accepted'
