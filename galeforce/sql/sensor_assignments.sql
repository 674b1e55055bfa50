-- Bridge rows named by turbine and sensor type (inner joins).
SELECT b.turbine_sensor_id, b.turbine_id, b.sensor_type_id, t.location_name AS turbine_name,
       s.sensor_name, s.parameter_name, s.unit_of_measurement, s.description
FROM turbine_sensors b
JOIN turbines t ON b.turbine_id = t.turbine_id
JOIN sensor_types s ON b.sensor_type_id = s.sensor_type_id
