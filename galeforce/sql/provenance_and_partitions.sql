-- Readings stamped with the fixed run time 2024-04-01T00:00:00Z, the default labels and the run's UTC date.
SELECT turbine_id, timestamp, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processing_timestamp,
       CASE WHEN data_quality_score IS NULL OR isnan(data_quality_score) THEN 1.0 ELSE data_quality_score END AS data_quality_score,
       '8.0' AS enrichment_version, 'spark_enrichment' AS source, 'galeforce' AS processed_by,
       2024 AS partition_year, 4 AS partition_month, 1 AS partition_day,
       coalesce(turbine_id, 'unknown') AS partition_turbine
FROM telemetry_readings
