-- Requests of January to March without an accepted reply, with the number and last status of their replies.
WITH asked AS (
  WITH requests AS (
    SELECT location_id, regexp_replace(query, '^\s+|\s+$', '', 'g') AS q,
           CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS obs_date
    FROM weather_locations
  )
  SELECT location_id, obs_date, q,
         'q=' || replace(replace(replace(url_encode(q), '%20', '+'), '~', '%7E'), '%2A', '*')
              || '&dt=' || strftime(obs_date, '%Y-%m-%d') AS params
  FROM requests
),
replies AS (
  SELECT location_id, dt, reply_id, any_value(http_status) AS http_status, any_value(fetched_at) AS fetched_at,
    bool_or(coalesce(http_status = 200 AND json_valid(body)
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON), '$.location') = 'OBJECT'
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON), '$.forecast.forecastday') = 'ARRAY', FALSE)) AS accepted
  FROM weather_history_replies GROUP BY ALL
),
state AS (
  SELECT location_id, dt, bool_or(accepted) AS done, count(*) AS n,
    arg_max(http_status, (fetched_at, reply_id)) AS last_status
  FROM replies GROUP BY ALL
)
SELECT r.location_id, r.obs_date, r.params, coalesce(s.n, 0) AS n_failed, s.last_status
FROM asked r LEFT JOIN state s ON s.location_id = r.location_id AND s.dt = r.obs_date
WHERE NOT coalesce(s.done, FALSE)
