-- Per location: replies, late replies (over an hour) and the worst delay in seconds.
WITH replies AS (
  SELECT DISTINCT response_id, location_id, epoch_us(landed_at) - epoch_us(requested_at) AS delay_us
  FROM weather_responses
),
per_location AS (
  SELECT location_id, count(*) AS n_replies, count(*) FILTER (WHERE delay_us > 3600000000) AS n_late,
         max(floor(delay_us / 1000000)) AS max_delay_s
  FROM replies GROUP BY location_id
)
SELECT l.location_id, l.city, coalesce(p.n_replies, 0) AS n_replies, coalesce(p.n_late, 0) AS n_late,
       CAST(p.max_delay_s AS BIGINT) AS max_delay_s
FROM weather_locations l LEFT JOIN per_location p USING (location_id)
