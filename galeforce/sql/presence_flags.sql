-- Per reading: register match, sensor-map size, and whether the as-of weather / maintenance match carries data.
WITH r AS (
  SELECT row_number() OVER () AS rid, turbine_id, timestamp, output_power,
         CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day
  FROM telemetry_readings),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY turbine_id, last_maintenance_date ORDER BY recorded_at DESC, maintenance_id DESC) AS rn
    FROM maintenance_log WHERE last_maintenance_date IS NOT NULL) WHERE rn = 1),
w AS (
  SELECT r.rid,
         w.observed_at IS NOT NULL AND (w.wind_speed_ms IS NOT NULL OR w.wind_direction_degrees IS NOT NULL
           OR w.temperature_celsius IS NOT NULL OR w.humidity_percent IS NOT NULL OR w.air_pressure_hpa IS NOT NULL
           OR w.visibility_km IS NOT NULL OR w.precipitation_mm IS NOT NULL) AS has_environmental_data
  FROM r ASOF LEFT JOIN weather_observations w ON r.turbine_id = w.turbine_id AND r.timestamp >= w.observed_at),
m AS (
  SELECT r.rid,
         k.maintenance_id IS NOT NULL AND (k.maintenance_status IS NOT NULL OR k.last_maintenance_date IS NOT NULL
           OR k.next_maintenance_date IS NOT NULL OR k.efficiency_rating IS NOT NULL OR k.operating_hours IS NOT NULL
           OR k.maintenance_notes IS NOT NULL OR k.technician_name IS NOT NULL) AS has_maintenance_data
  FROM r ASOF LEFT JOIN k ON r.turbine_id = k.turbine_id AND r.day >= k.last_maintenance_date),
ids AS (SELECT DISTINCT turbine_id FROM turbines),
smap AS (
  SELECT b.turbine_id, count(DISTINCT s.parameter_name) AS n
  FROM turbine_sensors b JOIN sensor_types s ON b.sensor_type_id = s.sensor_type_id GROUP BY b.turbine_id)
SELECT r.turbine_id, r.timestamp, r.output_power,
       ids.turbine_id IS NOT NULL AS sql_metadata_loaded,
       CAST(coalesce(smap.n, 0) AS INTEGER) AS sensor_count,
       coalesce(w.has_environmental_data, false) AS has_environmental_data,
       coalesce(m.has_maintenance_data, false) AS has_maintenance_data
FROM r
LEFT JOIN ids ON r.turbine_id = ids.turbine_id
LEFT JOIN smap ON r.turbine_id = smap.turbine_id
LEFT JOIN w ON r.rid = w.rid
LEFT JOIN m ON r.rid = m.rid
