-- Each measure rounded to its reporting precision, exact binary value, ties to even.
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
)
SELECT turbine_id, timestamp, output_power, rotor_rpm, max_power_limit, voltage, current, power_factor,
       CAST(round_even(CAST(printf('%.30f', n_output_power) AS DECIMAL(38,30)), 1) AS DOUBLE) AS q_output_power,
       CAST(round_even(CAST(printf('%.30f', n_rotor_rpm) AS DECIMAL(38,30)), 2) AS DOUBLE) AS q_rotor_rpm,
       CAST(round_even(CAST(printf('%.30f', n_max_power_limit) AS DECIMAL(38,30)), 1) AS DOUBLE) AS q_max_power_limit,
       CAST(round_even(CAST(printf('%.30f', n_voltage) AS DECIMAL(38,30)), 0) AS DOUBLE) AS q_voltage,
       CAST(round_even(CAST(printf('%.30f', n_current) AS DECIMAL(38,30)), 1) AS DOUBLE) AS q_current,
       CAST(round_even(CAST(printf('%.30f', n_power_factor) AS DECIMAL(38,30)), 3) AS DOUBLE) AS q_power_factor
FROM r
