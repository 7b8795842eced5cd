-- Monthly temperature extremes, hottest day and rainfall per location, from the day records fetched last.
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
records AS (
  SELECT location_id, TRY_CAST(json_extract_string(day, '$.date') AS DATE) AS date, json_extract(day, '$.day') AS d
  FROM days WHERE TRY_CAST(json_extract_string(day, '$.date') AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, json_extract_string(day, '$.date')
                             ORDER BY fetched_at DESC, reply_id DESC, day_place DESC) = 1
),
figures AS (
  SELECT location_id, date,
    TRY_CAST(json_extract_string(d, '$.maxtemp_c') AS DOUBLE) AS maxtemp_c,
    TRY_CAST(json_extract_string(d, '$.mintemp_c') AS DOUBLE) AS mintemp_c,
    TRY_CAST(json_extract_string(d, '$.totalprecip_mm') AS DOUBLE) AS totalprecip_mm
  FROM records WHERE json_type(d) = 'OBJECT'
)
SELECT location_id, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS n_days,
  min(mintemp_c) AS min_temp_c, max(maxtemp_c) AS max_temp_c,
  arg_max(date, (maxtemp_c, -(date - DATE '1970-01-01'))) FILTER (maxtemp_c IS NOT NULL) AS hottest_date,
  sum(totalprecip_mm) AS total_precip_mm, count(*) FILTER (totalprecip_mm > 0) AS wet_days
FROM figures GROUP BY ALL
