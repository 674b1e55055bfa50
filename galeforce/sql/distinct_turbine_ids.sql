-- Distinct register ids with their position in byte order.
SELECT turbine_id, CAST(row_number() OVER (ORDER BY turbine_id) AS INTEGER) AS position
FROM (SELECT DISTINCT turbine_id FROM turbines)
