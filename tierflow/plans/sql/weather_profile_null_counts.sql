-- NULL and present values per bronze weather column.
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
SELECT 'location_name' AS column_name, count(*) FILTER (WHERE location_name IS NULL) AS null_count, count(location_name) AS present_count FROM bronze
UNION ALL
SELECT 'location_region' AS column_name, count(*) FILTER (WHERE location_region IS NULL) AS null_count, count(location_region) AS present_count FROM bronze
UNION ALL
SELECT 'location_country' AS column_name, count(*) FILTER (WHERE location_country IS NULL) AS null_count, count(location_country) AS present_count FROM bronze
UNION ALL
SELECT 'location_lat' AS column_name, count(*) FILTER (WHERE location_lat IS NULL) AS null_count, count(location_lat) AS present_count FROM bronze
UNION ALL
SELECT 'location_lon' AS column_name, count(*) FILTER (WHERE location_lon IS NULL) AS null_count, count(location_lon) AS present_count FROM bronze
UNION ALL
SELECT 'location_tz_id' AS column_name, count(*) FILTER (WHERE location_tz_id IS NULL) AS null_count, count(location_tz_id) AS present_count FROM bronze
UNION ALL
SELECT 'location_localtime_epoch' AS column_name, count(*) FILTER (WHERE location_localtime_epoch IS NULL) AS null_count, count(location_localtime_epoch) AS present_count FROM bronze
UNION ALL
SELECT 'location_localtime' AS column_name, count(*) FILTER (WHERE location_localtime IS NULL) AS null_count, count(location_localtime) AS present_count FROM bronze
UNION ALL
SELECT 'current_last_updated_epoch' AS column_name, count(*) FILTER (WHERE current_last_updated_epoch IS NULL) AS null_count, count(current_last_updated_epoch) AS present_count FROM bronze
UNION ALL
SELECT 'current_last_updated' AS column_name, count(*) FILTER (WHERE current_last_updated IS NULL) AS null_count, count(current_last_updated) AS present_count FROM bronze
UNION ALL
SELECT 'current_temp_c' AS column_name, count(*) FILTER (WHERE current_temp_c IS NULL) AS null_count, count(current_temp_c) AS present_count FROM bronze
UNION ALL
SELECT 'current_temp_f' AS column_name, count(*) FILTER (WHERE current_temp_f IS NULL) AS null_count, count(current_temp_f) AS present_count FROM bronze
UNION ALL
SELECT 'current_is_day' AS column_name, count(*) FILTER (WHERE current_is_day IS NULL) AS null_count, count(current_is_day) AS present_count FROM bronze
UNION ALL
SELECT 'current_condition_text' AS column_name, count(*) FILTER (WHERE current_condition_text IS NULL) AS null_count, count(current_condition_text) AS present_count FROM bronze
UNION ALL
SELECT 'current_condition_icon' AS column_name, count(*) FILTER (WHERE current_condition_icon IS NULL) AS null_count, count(current_condition_icon) AS present_count FROM bronze
UNION ALL
SELECT 'current_condition_code' AS column_name, count(*) FILTER (WHERE current_condition_code IS NULL) AS null_count, count(current_condition_code) AS present_count FROM bronze
UNION ALL
SELECT 'current_wind_mph' AS column_name, count(*) FILTER (WHERE current_wind_mph IS NULL) AS null_count, count(current_wind_mph) AS present_count FROM bronze
UNION ALL
SELECT 'current_wind_kph' AS column_name, count(*) FILTER (WHERE current_wind_kph IS NULL) AS null_count, count(current_wind_kph) AS present_count FROM bronze
UNION ALL
SELECT 'current_wind_degree' AS column_name, count(*) FILTER (WHERE current_wind_degree IS NULL) AS null_count, count(current_wind_degree) AS present_count FROM bronze
UNION ALL
SELECT 'current_wind_dir' AS column_name, count(*) FILTER (WHERE current_wind_dir IS NULL) AS null_count, count(current_wind_dir) AS present_count FROM bronze
UNION ALL
SELECT 'current_pressure_mb' AS column_name, count(*) FILTER (WHERE current_pressure_mb IS NULL) AS null_count, count(current_pressure_mb) AS present_count FROM bronze
UNION ALL
SELECT 'current_pressure_in' AS column_name, count(*) FILTER (WHERE current_pressure_in IS NULL) AS null_count, count(current_pressure_in) AS present_count FROM bronze
UNION ALL
SELECT 'current_precip_mm' AS column_name, count(*) FILTER (WHERE current_precip_mm IS NULL) AS null_count, count(current_precip_mm) AS present_count FROM bronze
UNION ALL
SELECT 'current_precip_in' AS column_name, count(*) FILTER (WHERE current_precip_in IS NULL) AS null_count, count(current_precip_in) AS present_count FROM bronze
UNION ALL
SELECT 'current_humidity' AS column_name, count(*) FILTER (WHERE current_humidity IS NULL) AS null_count, count(current_humidity) AS present_count FROM bronze
UNION ALL
SELECT 'current_cloud' AS column_name, count(*) FILTER (WHERE current_cloud IS NULL) AS null_count, count(current_cloud) AS present_count FROM bronze
UNION ALL
SELECT 'current_feelslike_c' AS column_name, count(*) FILTER (WHERE current_feelslike_c IS NULL) AS null_count, count(current_feelslike_c) AS present_count FROM bronze
UNION ALL
SELECT 'current_feelslike_f' AS column_name, count(*) FILTER (WHERE current_feelslike_f IS NULL) AS null_count, count(current_feelslike_f) AS present_count FROM bronze
UNION ALL
SELECT 'current_windchill_c' AS column_name, count(*) FILTER (WHERE current_windchill_c IS NULL) AS null_count, count(current_windchill_c) AS present_count FROM bronze
UNION ALL
SELECT 'current_windchill_f' AS column_name, count(*) FILTER (WHERE current_windchill_f IS NULL) AS null_count, count(current_windchill_f) AS present_count FROM bronze
UNION ALL
SELECT 'current_heatindex_c' AS column_name, count(*) FILTER (WHERE current_heatindex_c IS NULL) AS null_count, count(current_heatindex_c) AS present_count FROM bronze
UNION ALL
SELECT 'current_heatindex_f' AS column_name, count(*) FILTER (WHERE current_heatindex_f IS NULL) AS null_count, count(current_heatindex_f) AS present_count FROM bronze
UNION ALL
SELECT 'current_dewpoint_c' AS column_name, count(*) FILTER (WHERE current_dewpoint_c IS NULL) AS null_count, count(current_dewpoint_c) AS present_count FROM bronze
UNION ALL
SELECT 'current_dewpoint_f' AS column_name, count(*) FILTER (WHERE current_dewpoint_f IS NULL) AS null_count, count(current_dewpoint_f) AS present_count FROM bronze
UNION ALL
SELECT 'current_vis_km' AS column_name, count(*) FILTER (WHERE current_vis_km IS NULL) AS null_count, count(current_vis_km) AS present_count FROM bronze
UNION ALL
SELECT 'current_vis_miles' AS column_name, count(*) FILTER (WHERE current_vis_miles IS NULL) AS null_count, count(current_vis_miles) AS present_count FROM bronze
UNION ALL
SELECT 'current_uv' AS column_name, count(*) FILTER (WHERE current_uv IS NULL) AS null_count, count(current_uv) AS present_count FROM bronze
UNION ALL
SELECT 'current_gust_mph' AS column_name, count(*) FILTER (WHERE current_gust_mph IS NULL) AS null_count, count(current_gust_mph) AS present_count FROM bronze
UNION ALL
SELECT 'current_gust_kph' AS column_name, count(*) FILTER (WHERE current_gust_kph IS NULL) AS null_count, count(current_gust_kph) AS present_count FROM bronze
