-- Hourly means per location: live observations where an hour has any, else fetched history.
WITH accepted AS (
  SELECT reply_id, location_id, fetched_at, CAST(body AS JSON) AS j
  FROM weather_history_replies
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(CAST(body AS JSON), '$.location') = 'OBJECT'
    AND json_type(CAST(body AS JSON), '$.forecast.forecastday') = 'ARRAY'
),
days AS (
  SELECT a.reply_id, a.location_id, a.fetched_at, CAST(d.key AS BIGINT) AS day_place, d.value AS day
  FROM accepted a, json_each(a.j, '$.forecast.forecastday') d
),
hours AS (
  SELECT d.reply_id, d.location_id, d.fetched_at, d.day_place, CAST(h.key AS BIGINT) AS hour_place, h.value AS h,
    TRY_CAST(json_extract_string(h.value, '$.time_epoch') AS BIGINT) AS time_epoch
  FROM days d, json_each(d.day, '$.hour') h
),
hourly AS (
  SELECT location_id, to_timestamp(time_epoch) AS observed_at,
    json_extract_string(h, '$.time') AS local_time,
    TRY_CAST(json_extract_string(h, '$.temp_c') AS DOUBLE) AS temp_c,
    TRY_CAST(json_extract_string(h, '$.humidity') AS BIGINT) AS humidity,
    TRY_CAST(json_extract_string(h, '$.precip_mm') AS DOUBLE) AS precip_mm,
    TRY_CAST(json_extract_string(h, '$.wind_kph') AS DOUBLE) AS wind_kph,
    TRY_CAST(json_extract_string(h, '$.gust_kph') AS DOUBLE) AS gust_kph,
    json_extract_string(h, '$.condition.text') AS condition,
    reply_id
  FROM hours WHERE time_epoch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, time_epoch
                             ORDER BY fetched_at DESC, reply_id DESC, day_place DESC, hour_place DESC) = 1
),
live AS (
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
),
points AS (
  SELECT location_id, time_bucket(INTERVAL '1 hour', last_updated) AS hour_start, 'live' AS source, temp_c, humidity FROM live
  UNION ALL
  SELECT location_id, time_bucket(INTERVAL '1 hour', observed_at), 'history', temp_c, humidity FROM hourly
)
SELECT location_id, hour_start, source, count(*) AS n_values, avg(temp_c) AS avg_temp_c, avg(humidity) AS avg_humidity
FROM points WHERE temp_c IS NOT NULL
GROUP BY location_id, hour_start, source
QUALIFY row_number() OVER (PARTITION BY location_id, hour_start ORDER BY source DESC) = 1
