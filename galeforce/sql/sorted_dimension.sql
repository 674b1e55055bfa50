-- The register in order of all its columns, with positions.
SELECT row_number() OVER (ORDER BY turbine_id NULLS FIRST, location_name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
    installation_date NULLS FIRST, manufacturer NULLS FIRST, model NULLS FIRST, nominal_power_kw NULLS FIRST, status NULLS FIRST) AS position,
  turbine_id, location_name, latitude, longitude, installation_date, manufacturer, model, nominal_power_kw, status
FROM turbines
