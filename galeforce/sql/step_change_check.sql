-- Measures that moved more than 10% (plus half a unit of precision) since the previous reading.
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
), p AS (
  SELECT *,
    lag(n_output_power) OVER w AS p_output_power, lag(n_rotor_rpm) OVER w AS p_rotor_rpm,
    lag(n_max_power_limit) OVER w AS p_max_power_limit, lag(n_voltage) OVER w AS p_voltage,
    lag(n_current) OVER w AS p_current, lag(n_power_factor) OVER w AS p_power_factor
  FROM r WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY turbine_id ORDER BY timestamp ASC NULLS FIRST, n_output_power ASC NULLS FIRST, n_rotor_rpm ASC NULLS FIRST, n_max_power_limit ASC NULLS FIRST, n_voltage ASC NULLS FIRST, n_current ASC NULLS FIRST, n_power_factor ASC NULLS FIRST, n_data_quality_score ASC NULLS FIRST, sensor_status ASC NULLS FIRST))
SELECT turbine_id, timestamp, output_power, rotor_rpm, max_power_limit, voltage, current, power_factor,
  abs(n_output_power - p_output_power) > 0.1 * abs(p_output_power) + 0.05 AS step_output_power,
  abs(n_rotor_rpm - p_rotor_rpm) > 0.1 * abs(p_rotor_rpm) + 0.005 AS step_rotor_rpm,
  abs(n_max_power_limit - p_max_power_limit) > 0.1 * abs(p_max_power_limit) + 0.05 AS step_max_power_limit,
  abs(n_voltage - p_voltage) > 0.1 * abs(p_voltage) + 0.5 AS step_voltage,
  abs(n_current - p_current) > 0.1 * abs(p_current) + 0.05 AS step_current,
  abs(n_power_factor - p_power_factor) > 0.1 * abs(p_power_factor) + 0.0005 AS step_power_factor
FROM p
