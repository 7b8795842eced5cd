-- Daily air quality per location, each reply once.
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
aq AS (
  SELECT DISTINCT location_id, response_id,
         CAST(to_timestamp(TRY_CAST(json_extract_string(j, '$.current.last_updated_epoch') AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS obs_date,
         TRY_CAST(json_extract_string(j, '$.current.air_quality.pm2_5') AS DOUBLE) AS pm2_5,
         TRY_CAST(json_extract_string(j, '$.current.air_quality.pm10') AS DOUBLE) AS pm10,
         TRY_CAST(json_extract_string(j, '$.current.air_quality."us-epa-index"') AS BIGINT) AS epa
  FROM accepted WHERE json_type(j, '$.current.air_quality') = 'OBJECT'
)
SELECT location_id, obs_date, count(*) AS n_readings, avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10, max(epa) AS max_epa_index
FROM aq GROUP BY location_id, obs_date
