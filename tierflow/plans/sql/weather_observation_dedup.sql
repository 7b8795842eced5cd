-- One row per location and provider update time: the first landed reply.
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
obs AS (
  SELECT location_id, response_id, landed_at,
         TRY_CAST(json_extract_string(j, '$.current.last_updated_epoch') AS BIGINT) AS epoch,
         TRY_CAST(json_extract_string(j, '$.current.temp_c') AS DOUBLE) AS temp_c,
         TRY_CAST(json_extract_string(j, '$.current.humidity') AS BIGINT) AS humidity,
         TRY_CAST(json_extract_string(j, '$.current.precip_mm') AS DOUBLE) AS precip_mm,
         TRY_CAST(json_extract_string(j, '$.current.wind_kph') AS DOUBLE) AS wind_kph
  FROM accepted
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, epoch ORDER BY landed_at, response_id) AS rn,
         count(*) OVER (PARTITION BY location_id, epoch) AS n_replies
  FROM obs WHERE epoch IS NOT NULL
)
SELECT location_id, to_timestamp(epoch) AS last_updated, response_id, landed_at, temp_c, humidity, precip_mm, wind_kph, n_replies
FROM ranked WHERE rn = 1
