-- The sensor catalogue as stored.
SELECT sensor_type_id, sensor_name, parameter_name, description, unit_of_measurement,
       CAST(min_value AS DOUBLE) AS min_value, CAST(max_value AS DOUBLE) AS max_value, manufacturer, sensor_model
FROM sensor_types
