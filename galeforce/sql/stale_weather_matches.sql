-- Per turbine and UTC day of the reading: readings, readings with a weather observation at or before their
-- time, readings whose observation is more than 3 hours (10800 s) older, and the oldest match's age in seconds.
SELECT r.turbine_id, CAST(r.timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
       count(w.observed_at) AS matched,
       count(*) FILTER (WHERE epoch_us(r.timestamp) - epoch_us(w.observed_at) > 10800000000) AS stale,
       max((epoch_us(r.timestamp) - epoch_us(w.observed_at)) / 1e6) AS max_age_seconds
FROM telemetry_readings r ASOF LEFT JOIN weather_observations w
  ON r.turbine_id = w.turbine_id AND r.timestamp >= w.observed_at
WHERE r.turbine_id IS NOT NULL AND r.timestamp IS NOT NULL
GROUP BY 1, 2
