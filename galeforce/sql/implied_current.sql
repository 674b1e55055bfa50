-- Current implied by power, voltage and power factor, and its mean with the reported current.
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
), c AS (
  SELECT *, CASE WHEN n_output_power > 0 AND n_voltage > 0 AND n_power_factor > 0
                 THEN n_output_power * 1000.0 / (n_voltage * n_power_factor * 1.732) END AS implied_current
  FROM r)
SELECT turbine_id, timestamp, output_power, voltage, current, power_factor, implied_current,
       CAST(round_even(CAST(printf('%.30f', (implied_current + n_current) / 2.0) AS DECIMAL(38,30)), 1) AS DOUBLE) AS blended_current
FROM c
