-- One register row per id: the greatest row by value, column by column.
WITH lk AS (
  SELECT * FROM (
    SELECT turbine_id, location_name AS turbine_name, latitude AS location_lat, longitude AS location_lng,
           installation_date, manufacturer, model, nominal_power_kw, status,
           row_number() OVER (PARTITION BY turbine_id ORDER BY location_name DESC NULLS LAST, latitude DESC NULLS LAST,
             longitude DESC NULLS LAST, installation_date DESC NULLS LAST, manufacturer DESC NULLS LAST, model DESC NULLS LAST,
             nominal_power_kw DESC NULLS LAST, status DESC NULLS LAST) AS pick
    FROM turbines) WHERE pick = 1
)
SELECT turbine_id, turbine_name, location_lat, location_lng, installation_date, manufacturer, model, nominal_power_kw, status,
       CAST(NULL AS DOUBLE) AS hub_height_m, CAST(NULL AS DOUBLE) AS rotor_diameter_m
FROM lk
