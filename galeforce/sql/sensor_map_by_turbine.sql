-- Per turbine and exact parameter name, the sensor with the lowest (type id, bridge id).
SELECT turbine_id, parameter_name, sensor_name, unit_of_measurement, description, sensor_type_id, turbine_sensor_id
FROM (
  SELECT b.turbine_id, s.parameter_name, s.sensor_name, s.unit_of_measurement, s.description, s.sensor_type_id, b.turbine_sensor_id,
         row_number() OVER (PARTITION BY b.turbine_id, s.parameter_name ORDER BY s.sensor_type_id, b.turbine_sensor_id) AS rn
  FROM turbine_sensors b JOIN sensor_types s ON b.sensor_type_id = s.sensor_type_id
) WHERE rn = 1
