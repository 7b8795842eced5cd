-- Accepted weather replies flattened to their 39 observation leaves.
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
bronze AS (
  SELECT
    json_extract_string(j, '$.location.name') AS location_name,
    json_extract_string(j, '$.location.region') AS location_region,
    json_extract_string(j, '$.location.country') AS location_country,
    TRY_CAST(json_extract_string(j, '$.location.lat') AS DOUBLE) AS location_lat,
    TRY_CAST(json_extract_string(j, '$.location.lon') AS DOUBLE) AS location_lon,
    json_extract_string(j, '$.location.tz_id') AS location_tz_id,
    TRY_CAST(json_extract_string(j, '$.location.localtime_epoch') AS BIGINT) AS location_localtime_epoch,
    json_extract_string(j, '$.location.localtime') AS location_localtime,
    TRY_CAST(json_extract_string(j, '$.current.last_updated_epoch') AS BIGINT) AS current_last_updated_epoch,
    json_extract_string(j, '$.current.last_updated') AS current_last_updated,
    TRY_CAST(json_extract_string(j, '$.current.temp_c') AS DOUBLE) AS current_temp_c,
    TRY_CAST(json_extract_string(j, '$.current.temp_f') AS DOUBLE) AS current_temp_f,
    TRY_CAST(json_extract_string(j, '$.current.is_day') AS BIGINT) AS current_is_day,
    json_extract_string(j, '$.current.condition.text') AS current_condition_text,
    json_extract_string(j, '$.current.condition.icon') AS current_condition_icon,
    TRY_CAST(json_extract_string(j, '$.current.condition.code') AS BIGINT) AS current_condition_code,
    TRY_CAST(json_extract_string(j, '$.current.wind_mph') AS DOUBLE) AS current_wind_mph,
    TRY_CAST(json_extract_string(j, '$.current.wind_kph') AS DOUBLE) AS current_wind_kph,
    TRY_CAST(json_extract_string(j, '$.current.wind_degree') AS BIGINT) AS current_wind_degree,
    json_extract_string(j, '$.current.wind_dir') AS current_wind_dir,
    TRY_CAST(json_extract_string(j, '$.current.pressure_mb') AS DOUBLE) AS current_pressure_mb,
    TRY_CAST(json_extract_string(j, '$.current.pressure_in') AS DOUBLE) AS current_pressure_in,
    TRY_CAST(json_extract_string(j, '$.current.precip_mm') AS DOUBLE) AS current_precip_mm,
    TRY_CAST(json_extract_string(j, '$.current.precip_in') AS DOUBLE) AS current_precip_in,
    TRY_CAST(json_extract_string(j, '$.current.humidity') AS BIGINT) AS current_humidity,
    TRY_CAST(json_extract_string(j, '$.current.cloud') AS BIGINT) AS current_cloud,
    TRY_CAST(json_extract_string(j, '$.current.feelslike_c') AS DOUBLE) AS current_feelslike_c,
    TRY_CAST(json_extract_string(j, '$.current.feelslike_f') AS DOUBLE) AS current_feelslike_f,
    TRY_CAST(json_extract_string(j, '$.current.windchill_c') AS DOUBLE) AS current_windchill_c,
    TRY_CAST(json_extract_string(j, '$.current.windchill_f') AS DOUBLE) AS current_windchill_f,
    TRY_CAST(json_extract_string(j, '$.current.heatindex_c') AS DOUBLE) AS current_heatindex_c,
    TRY_CAST(json_extract_string(j, '$.current.heatindex_f') AS DOUBLE) AS current_heatindex_f,
    TRY_CAST(json_extract_string(j, '$.current.dewpoint_c') AS DOUBLE) AS current_dewpoint_c,
    TRY_CAST(json_extract_string(j, '$.current.dewpoint_f') AS DOUBLE) AS current_dewpoint_f,
    TRY_CAST(json_extract_string(j, '$.current.vis_km') AS DOUBLE) AS current_vis_km,
    TRY_CAST(json_extract_string(j, '$.current.vis_miles') AS DOUBLE) AS current_vis_miles,
    TRY_CAST(json_extract_string(j, '$.current.uv') AS DOUBLE) AS current_uv,
    TRY_CAST(json_extract_string(j, '$.current.gust_mph') AS DOUBLE) AS current_gust_mph,
    TRY_CAST(json_extract_string(j, '$.current.gust_kph') AS DOUBLE) AS current_gust_kph
  FROM accepted
)
SELECT * FROM bronze
