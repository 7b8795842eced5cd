-- One row per location and hour of the accepted history replies, from the reply fetched last.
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
)
SELECT * FROM hourly
