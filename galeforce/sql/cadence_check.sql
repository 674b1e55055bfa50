-- Seconds since the turbine's previous reading, flagged outside 5..57 s.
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
  SELECT *, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS gap_seconds
  FROM r WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY turbine_id ORDER BY timestamp ASC NULLS FIRST, n_output_power ASC NULLS FIRST, n_rotor_rpm ASC NULLS FIRST, n_max_power_limit ASC NULLS FIRST, n_voltage ASC NULLS FIRST, n_current ASC NULLS FIRST, n_power_factor ASC NULLS FIRST, n_data_quality_score ASC NULLS FIRST, sensor_status ASC NULLS FIRST))
SELECT turbine_id, timestamp, output_power, gap_seconds, gap_seconds < 5 OR gap_seconds > 57 AS out_of_cadence FROM p
