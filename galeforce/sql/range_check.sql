-- Every measure against its sensor's bounds: the turbine's own sensor, else the lowest catalogue type.
WITH r AS (
  SELECT *,
    CASE WHEN isnan(output_power) THEN NULL ELSE output_power END AS n_output_power,
    CASE WHEN isnan(rotor_rpm) THEN NULL ELSE rotor_rpm END AS n_rotor_rpm,
    CASE WHEN isnan(max_power_limit) THEN NULL ELSE max_power_limit END AS n_max_power_limit,
    CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS n_voltage,
    CASE WHEN isnan(current) THEN NULL ELSE current END AS n_current,
    CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END AS n_power_factor,
    CASE WHEN isnan(data_quality_score) THEN NULL ELSE data_quality_score END AS n_data_quality_score
  FROM telemetry_readings
),
long AS (
  SELECT turbine_id, timestamp, 'output_power' AS parameter_name, n_output_power AS value FROM r
  UNION ALL SELECT turbine_id, timestamp, 'rotor_rpm', n_rotor_rpm FROM r
  UNION ALL SELECT turbine_id, timestamp, 'max_power_limit', n_max_power_limit FROM r
  UNION ALL SELECT turbine_id, timestamp, 'voltage', n_voltage FROM r
  UNION ALL SELECT turbine_id, timestamp, 'current', n_current FROM r
  UNION ALL SELECT turbine_id, timestamp, 'power_factor', n_power_factor FROM r),
own AS (
  SELECT * FROM (
    SELECT b.turbine_id, s.parameter_name, s.sensor_type_id, s.min_value, s.max_value,
           row_number() OVER (PARTITION BY b.turbine_id, s.parameter_name ORDER BY s.sensor_type_id, b.turbine_sensor_id) AS rn
    FROM turbine_sensors b JOIN sensor_types s ON b.sensor_type_id = s.sensor_type_id) WHERE rn = 1),
cat AS (
  SELECT * FROM (
    SELECT parameter_name, sensor_type_id, min_value, max_value,
           row_number() OVER (PARTITION BY parameter_name ORDER BY sensor_type_id) AS rn
    FROM sensor_types) WHERE rn = 1),
j AS (
  SELECT long.*,
    CASE WHEN own.sensor_type_id IS NOT NULL THEN own.sensor_type_id ELSE cat.sensor_type_id END AS bound_sensor_type_id,
    CASE WHEN own.sensor_type_id IS NOT NULL THEN own.min_value ELSE cat.min_value END AS min_value,
    CASE WHEN own.sensor_type_id IS NOT NULL THEN own.max_value ELSE cat.max_value END AS max_value
  FROM long
  LEFT JOIN own ON long.turbine_id = own.turbine_id AND long.parameter_name = own.parameter_name
  LEFT JOIN cat ON long.parameter_name = cat.parameter_name)
SELECT turbine_id, timestamp, parameter_name, value, bound_sensor_type_id, min_value, max_value,
  CASE WHEN value IS NULL THEN NULL ELSE coalesce(value < min_value, false) OR coalesce(value > max_value, false) END AS out_of_range,
  CASE WHEN value < min_value THEN min_value WHEN value > max_value THEN max_value ELSE value END AS clamped_value
FROM j
