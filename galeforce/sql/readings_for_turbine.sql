-- All readings of TURBINE_000001 by exact key.
SELECT * FROM telemetry_readings WHERE turbine_id = 'TURBINE_000001'
