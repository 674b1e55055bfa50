-- Every reading with its turbine's lookup row (left join).
WITH lk AS (
  SELECT * FROM (
    SELECT turbine_id, location_name AS turbine_name, latitude AS location_lat, longitude AS location_lng,
           installation_date, manufacturer, model, nominal_power_kw, status,
           row_number() OVER (PARTITION BY turbine_id ORDER BY location_name DESC NULLS LAST, latitude DESC NULLS LAST,
             longitude DESC NULLS LAST, installation_date DESC NULLS LAST, manufacturer DESC NULLS LAST, model DESC NULLS LAST,
             nominal_power_kw DESC NULLS LAST, status DESC NULLS LAST) AS pick
    FROM turbines) WHERE pick = 1
)
SELECT r.turbine_id, r.timestamp, r.output_power, lk.turbine_name, lk.location_lat, lk.location_lng, lk.installation_date,
       lk.manufacturer, lk.model, lk.nominal_power_kw, lk.status, lk.turbine_id IS NOT NULL AS matched
FROM telemetry_readings r LEFT JOIN lk ON r.turbine_id = lk.turbine_id
