-- The 12 newest readings of each non-NULL turbine id.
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
       data_quality_score, sensor_status, rank
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp DESC NULLS LAST, n_output_power DESC NULLS LAST, n_rotor_rpm DESC NULLS LAST, n_max_power_limit DESC NULLS LAST, n_voltage DESC NULLS LAST, n_current DESC NULLS LAST, n_power_factor DESC NULLS LAST, n_data_quality_score DESC NULLS LAST, sensor_status DESC NULLS LAST) AS INTEGER) AS rank
      FROM r WHERE turbine_id IS NOT NULL)
WHERE rank <= 12
