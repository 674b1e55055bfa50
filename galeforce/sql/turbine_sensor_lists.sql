-- Sensor assignments numbered per turbine in sensor type order.
SELECT b.turbine_id,
       CAST(row_number() OVER (PARTITION BY b.turbine_id ORDER BY b.sensor_type_id, b.turbine_sensor_id, t.location_name NULLS LAST) AS INTEGER) AS position,
       b.turbine_sensor_id, b.sensor_type_id, t.location_name AS turbine_name,
       s.sensor_name, s.parameter_name, s.unit_of_measurement, s.description
FROM turbine_sensors b
JOIN turbines t ON b.turbine_id = t.turbine_id
JOIN sensor_types s ON b.sensor_type_id = s.sensor_type_id
