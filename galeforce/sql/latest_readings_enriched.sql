-- Latest 12 readings per turbine id with name, efficiency, status and three-phase power.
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
), lk AS (
  SELECT * FROM (
    SELECT turbine_id, location_name AS turbine_name, latitude AS location_lat, longitude AS location_lng,
           installation_date, manufacturer, model, nominal_power_kw, status,
           row_number() OVER (PARTITION BY turbine_id ORDER BY location_name DESC NULLS LAST, latitude DESC NULLS LAST,
             longitude DESC NULLS LAST, installation_date DESC NULLS LAST, manufacturer DESC NULLS LAST, model DESC NULLS LAST,
             nominal_power_kw DESC NULLS LAST, status DESC NULLS LAST) AS pick
    FROM turbines) WHERE pick = 1
),
l AS (SELECT *, CAST(row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp DESC NULLS LAST, n_output_power DESC NULLS LAST, n_rotor_rpm DESC NULLS LAST, n_max_power_limit DESC NULLS LAST, n_voltage DESC NULLS LAST, n_current DESC NULLS LAST, n_power_factor DESC NULLS LAST, n_data_quality_score DESC NULLS LAST, sensor_status DESC NULLS LAST) AS INTEGER) AS rank
      FROM r WHERE turbine_id IS NOT NULL)
SELECT l.turbine_id, rank, l.timestamp, l.output_power, lk.turbine_name,
       CASE WHEN lk.nominal_power_kw > 0 THEN CAST(round_even(CAST(printf('%.30f', n_output_power / CAST(lk.nominal_power_kw AS DOUBLE) * 100.0) AS DECIMAL(38,30)), 2) AS DOUBLE)
            WHEN lk.nominal_power_kw <= 0 AND n_output_power IS NOT NULL THEN 0.0 END AS efficiency_percent,
       CASE WHEN n_output_power > 100 THEN 'generating' WHEN n_output_power > 0 THEN 'low_generation'
            WHEN n_output_power <= 0 THEN 'stopped' END AS operational_status,
       CAST(round_even(CAST(printf('%.30f', n_voltage * n_current * n_power_factor * 1.732 / 1000.0) AS DECIMAL(38,30)), 2) AS DOUBLE) AS calculated_power_kw
FROM l LEFT JOIN lk ON l.turbine_id = lk.turbine_id
WHERE rank <= 12
