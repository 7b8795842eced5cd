-- Distinct values per bronze weather column, NULL counting as one value.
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
SELECT 'location_name' AS column_name, count(DISTINCT location_name) + max(CASE WHEN location_name IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'location_region' AS column_name, count(DISTINCT location_region) + max(CASE WHEN location_region IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'location_country' AS column_name, count(DISTINCT location_country) + max(CASE WHEN location_country IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'location_lat' AS column_name, count(DISTINCT location_lat) + max(CASE WHEN location_lat IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'location_lon' AS column_name, count(DISTINCT location_lon) + max(CASE WHEN location_lon IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'location_tz_id' AS column_name, count(DISTINCT location_tz_id) + max(CASE WHEN location_tz_id IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'location_localtime_epoch' AS column_name, count(DISTINCT location_localtime_epoch) + max(CASE WHEN location_localtime_epoch IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'location_localtime' AS column_name, count(DISTINCT location_localtime) + max(CASE WHEN location_localtime IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_last_updated_epoch' AS column_name, count(DISTINCT current_last_updated_epoch) + max(CASE WHEN current_last_updated_epoch IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_last_updated' AS column_name, count(DISTINCT current_last_updated) + max(CASE WHEN current_last_updated IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_temp_c' AS column_name, count(DISTINCT current_temp_c) + max(CASE WHEN current_temp_c IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_temp_f' AS column_name, count(DISTINCT current_temp_f) + max(CASE WHEN current_temp_f IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_is_day' AS column_name, count(DISTINCT current_is_day) + max(CASE WHEN current_is_day IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_condition_text' AS column_name, count(DISTINCT current_condition_text) + max(CASE WHEN current_condition_text IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_condition_icon' AS column_name, count(DISTINCT current_condition_icon) + max(CASE WHEN current_condition_icon IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_condition_code' AS column_name, count(DISTINCT current_condition_code) + max(CASE WHEN current_condition_code IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_wind_mph' AS column_name, count(DISTINCT current_wind_mph) + max(CASE WHEN current_wind_mph IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_wind_kph' AS column_name, count(DISTINCT current_wind_kph) + max(CASE WHEN current_wind_kph IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_wind_degree' AS column_name, count(DISTINCT current_wind_degree) + max(CASE WHEN current_wind_degree IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_wind_dir' AS column_name, count(DISTINCT current_wind_dir) + max(CASE WHEN current_wind_dir IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_pressure_mb' AS column_name, count(DISTINCT current_pressure_mb) + max(CASE WHEN current_pressure_mb IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_pressure_in' AS column_name, count(DISTINCT current_pressure_in) + max(CASE WHEN current_pressure_in IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_precip_mm' AS column_name, count(DISTINCT current_precip_mm) + max(CASE WHEN current_precip_mm IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_precip_in' AS column_name, count(DISTINCT current_precip_in) + max(CASE WHEN current_precip_in IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_humidity' AS column_name, count(DISTINCT current_humidity) + max(CASE WHEN current_humidity IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_cloud' AS column_name, count(DISTINCT current_cloud) + max(CASE WHEN current_cloud IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_feelslike_c' AS column_name, count(DISTINCT current_feelslike_c) + max(CASE WHEN current_feelslike_c IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_feelslike_f' AS column_name, count(DISTINCT current_feelslike_f) + max(CASE WHEN current_feelslike_f IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_windchill_c' AS column_name, count(DISTINCT current_windchill_c) + max(CASE WHEN current_windchill_c IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_windchill_f' AS column_name, count(DISTINCT current_windchill_f) + max(CASE WHEN current_windchill_f IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_heatindex_c' AS column_name, count(DISTINCT current_heatindex_c) + max(CASE WHEN current_heatindex_c IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_heatindex_f' AS column_name, count(DISTINCT current_heatindex_f) + max(CASE WHEN current_heatindex_f IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_dewpoint_c' AS column_name, count(DISTINCT current_dewpoint_c) + max(CASE WHEN current_dewpoint_c IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_dewpoint_f' AS column_name, count(DISTINCT current_dewpoint_f) + max(CASE WHEN current_dewpoint_f IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_vis_km' AS column_name, count(DISTINCT current_vis_km) + max(CASE WHEN current_vis_km IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_vis_miles' AS column_name, count(DISTINCT current_vis_miles) + max(CASE WHEN current_vis_miles IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_uv' AS column_name, count(DISTINCT current_uv) + max(CASE WHEN current_uv IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_gust_mph' AS column_name, count(DISTINCT current_gust_mph) + max(CASE WHEN current_gust_mph IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
UNION ALL
SELECT 'current_gust_kph' AS column_name, count(DISTINCT current_gust_kph) + max(CASE WHEN current_gust_kph IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM bronze
