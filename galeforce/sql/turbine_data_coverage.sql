-- Registered ids with their exact-match reading counts.
SELECT t.turbine_id, coalesce(c.n, 0) AS reading_count, coalesce(c.n, 0) > 0 AS has_data
FROM (SELECT DISTINCT turbine_id FROM turbines) t
LEFT JOIN (SELECT turbine_id, count(*) AS n FROM telemetry_readings GROUP BY turbine_id) c ON t.turbine_id = c.turbine_id
