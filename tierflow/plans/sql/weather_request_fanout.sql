-- One history request per location and day, with form-encoded query parameters.
WITH requests AS (
  SELECT location_id, regexp_replace(query, '^\s+|\s+$', '', 'g') AS q,
         CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS obs_date
  FROM weather_locations
)
SELECT location_id, obs_date, q,
       'q=' || replace(replace(replace(url_encode(q), '%20', '+'), '~', '%7E'), '%2A', '*')
            || '&dt=' || strftime(obs_date, '%Y-%m-%d') AS params
FROM requests
