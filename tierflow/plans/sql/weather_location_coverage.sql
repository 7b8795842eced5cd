-- Per listed location: observed days, first and last observation and the longest gap in hours.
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
),
times AS (
  SELECT DISTINCT location_id, TRY_CAST(json_extract_string(j, '$.current.last_updated_epoch') AS BIGINT) AS epoch
  FROM accepted
),
gaps AS (
  SELECT location_id, epoch, epoch - lag(epoch) OVER (PARTITION BY location_id ORDER BY epoch) AS gap_s
  FROM times WHERE epoch IS NOT NULL
),
per_location AS (
  SELECT location_id, count(DISTINCT CAST(to_timestamp(epoch) AT TIME ZONE 'UTC' AS DATE)) AS n_days,
         min(epoch) AS first_epoch, max(epoch) AS last_epoch, max(gap_s) AS max_gap_s
  FROM gaps GROUP BY location_id
)
SELECT l.location_id, l.city, coalesce(p.n_days, 0) AS n_days, to_timestamp(p.first_epoch) AS first_observation,
       to_timestamp(p.last_epoch) AS last_observation, p.max_gap_s / 3600.0 AS max_gap_hours
FROM weather_locations l LEFT JOIN per_location p USING (location_id)
