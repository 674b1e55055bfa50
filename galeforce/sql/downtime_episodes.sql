-- Runs of consecutive readings without production, per turbine, with the maintenance records of their days.
WITH r AS (
  SELECT *,
    CASE WHEN isnan(rotor_rpm) THEN NULL ELSE rotor_rpm END AS n_rotor_rpm,
    CASE WHEN isnan(max_power_limit) THEN NULL ELSE max_power_limit END AS n_max_power_limit,
    CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS n_voltage,
    CASE WHEN isnan(current) THEN NULL ELSE current END AS n_current,
    CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END AS n_power_factor,
    CASE WHEN isnan(data_quality_score) THEN NULL ELSE data_quality_score END AS n_data_quality_score
  FROM telemetry_readings WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL AND output_power IS NOT NULL AND NOT isnan(output_power)
), o AS (
  SELECT turbine_id, timestamp, output_power <= 0 AS stopped,
    row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp, output_power, n_rotor_rpm NULLS FIRST, n_max_power_limit NULLS FIRST, n_voltage NULLS FIRST, n_current NULLS FIRST, n_power_factor NULLS FIRST, n_data_quality_score NULLS FIRST, sensor_status NULLS FIRST) AS n
  FROM r
), i AS (
  SELECT *, n - row_number() OVER (PARTITION BY turbine_id, stopped ORDER BY n) AS run, lead(timestamp) OVER (PARTITION BY turbine_id ORDER BY n) AS following
  FROM o
), e AS (
  SELECT turbine_id, min(timestamp) AS started_at, max(timestamp) AS last_stopped_at, max(n) AS last_n, count(*) AS stopped_readings
  FROM i WHERE stopped GROUP BY turbine_id, run
), x AS (
  SELECT e.turbine_id, started_at, last_stopped_at, i.following AS resumed_at, stopped_readings
  FROM e JOIN i ON i.turbine_id = e.turbine_id AND i.n = e.last_n
)
SELECT turbine_id, started_at, last_stopped_at, resumed_at, stopped_readings,
  (SELECT count(*) FROM maintenance_log m WHERE m.turbine_id = x.turbine_id
     AND m.last_maintenance_date BETWEEN CAST(started_at AS DATE) AND CAST(coalesce(resumed_at, last_stopped_at) AS DATE)) AS maintenance_records
FROM x
