-- Every reading with the turbine's latest kept maintenance record dated on or before its UTC day.
WITH k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY turbine_id, last_maintenance_date ORDER BY recorded_at DESC, maintenance_id DESC) AS rn
    FROM maintenance_log WHERE last_maintenance_date IS NOT NULL) WHERE rn = 1),
r AS (SELECT turbine_id, timestamp, output_power, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM telemetry_readings)
SELECT r.turbine_id, r.timestamp, r.output_power, k.maintenance_id, k.maintenance_status, k.last_maintenance_date,
       k.next_maintenance_date, k.efficiency_rating, k.operating_hours, k.maintenance_notes, k.technician_name
FROM r ASOF LEFT JOIN k ON r.turbine_id = k.turbine_id AND r.day >= k.last_maintenance_date
