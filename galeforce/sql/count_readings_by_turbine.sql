-- Stored readings per non-NULL turbine id.
SELECT turbine_id, count(*) AS reading_count
FROM telemetry_readings WHERE turbine_id IS NOT NULL GROUP BY turbine_id
