-- Per registered turbine and measure: the turbine's own sensor (lowest sensor type id, then bridge id),
-- else the catalogue's lowest type id for the exact parameter name, else none.
WITH ids AS (SELECT DISTINCT turbine_id FROM turbines),
measures AS (
  SELECT unnest(['output_power', 'rotor_rpm', 'max_power_limit', 'voltage', 'current', 'power_factor']) AS parameter_name
),
own AS (
  SELECT turbine_id, parameter_name, sensor_type_id, sensor_name, turbine_sensor_id FROM (
    SELECT b.turbine_id, s.parameter_name, s.sensor_type_id, s.sensor_name, b.turbine_sensor_id,
           row_number() OVER (PARTITION BY b.turbine_id, s.parameter_name ORDER BY s.sensor_type_id, b.turbine_sensor_id) AS rn
    FROM turbine_sensors b JOIN sensor_types s ON b.sensor_type_id = s.sensor_type_id
  ) WHERE rn = 1
),
cat AS (
  SELECT parameter_name, sensor_type_id, sensor_name FROM (
    SELECT parameter_name, sensor_type_id, sensor_name,
           row_number() OVER (PARTITION BY parameter_name ORDER BY sensor_type_id) AS rn
    FROM sensor_types
  ) WHERE rn = 1
)
SELECT i.turbine_id, m.parameter_name,
       CASE WHEN o.turbine_id IS NOT NULL THEN 'own' WHEN c.parameter_name IS NOT NULL THEN 'catalogue' ELSE 'none' END AS coverage,
       CASE WHEN o.turbine_id IS NOT NULL THEN o.sensor_type_id ELSE c.sensor_type_id END AS sensor_type_id,
       CASE WHEN o.turbine_id IS NOT NULL THEN o.sensor_name ELSE c.sensor_name END AS sensor_name,
       o.turbine_sensor_id
FROM ids i CROSS JOIN measures m
LEFT JOIN own o ON o.turbine_id = i.turbine_id AND o.parameter_name = m.parameter_name
LEFT JOIN cat c ON c.parameter_name = m.parameter_name
