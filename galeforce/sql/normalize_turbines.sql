-- The turbine register under the enrichment's field names.
SELECT turbine_id, location_name AS turbine_name, latitude AS location_lat, longitude AS location_lng,
       installation_date, manufacturer, model, nominal_power_kw, status,
       CAST(NULL AS DOUBLE) AS hub_height_m, CAST(NULL AS DOUBLE) AS rotor_diameter_m
FROM turbines
