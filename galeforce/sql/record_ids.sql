-- Record ids in seconds and in truncated milliseconds (UTC).
SELECT turbine_id, timestamp,
  coalesce(turbine_id, 'unknown') || '_' || strftime(timestamp AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS record_id_basic,
  coalesce(turbine_id, 'unknown') || '_' || strftime(timestamp AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') || '_'
    || substr(strftime(timestamp AT TIME ZONE 'UTC', '%f'), 1, 3) AS record_id_full
FROM telemetry_readings
