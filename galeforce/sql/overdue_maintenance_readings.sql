-- Per turbine and UTC day of the reading: readings, readings matched to a kept maintenance record dated on or
-- before their day, readings whose day is after that record's next maintenance date, and the most days past it.
WITH k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY turbine_id, last_maintenance_date ORDER BY recorded_at DESC, maintenance_id DESC) AS rn
    FROM maintenance_log WHERE last_maintenance_date IS NOT NULL) WHERE rn = 1),
r AS (
  SELECT turbine_id, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM telemetry_readings
  WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL),
m AS (
  SELECT r.turbine_id, r.day, k.maintenance_id, k.next_maintenance_date
  FROM r ASOF LEFT JOIN k ON r.turbine_id = k.turbine_id AND r.day >= k.last_maintenance_date)
SELECT turbine_id, day, count(*) AS readings, count(maintenance_id) AS matched,
       count(*) FILTER (WHERE day > next_maintenance_date) AS overdue,
       max(date_diff('day', next_maintenance_date, day)) FILTER (WHERE day > next_maintenance_date) AS max_days_overdue
FROM m GROUP BY 1, 2
