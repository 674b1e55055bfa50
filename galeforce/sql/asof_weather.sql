-- Every reading with the time of the turbine's latest observation at or before the reading time.
-- (Several observations may share that time; which one supplies the values is left open.)
SELECT r.turbine_id, r.timestamp, r.output_power, w.observed_at AS weather_observed_at
FROM telemetry_readings r ASOF LEFT JOIN weather_observations w
  ON r.turbine_id = w.turbine_id AND r.timestamp >= w.observed_at
