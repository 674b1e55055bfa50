-- Latest-1 export report: records per registered turbine (at most one), then one total row.
WITH ids AS (SELECT DISTINCT turbine_id FROM turbines),
c AS (SELECT turbine_id, count(*) AS n FROM telemetry_readings GROUP BY turbine_id),
d AS (SELECT ids.turbine_id, CAST(least(coalesce(c.n, 0), 1) AS BIGINT) AS records
      FROM ids LEFT JOIN c ON ids.turbine_id = c.turbine_id)
SELECT turbine_id, records, CASE WHEN records > 0 THEN 'processed' ELSE 'no_data' END AS status,
       CAST(NULL AS BIGINT) AS processed_turbines, CAST(NULL AS BIGINT) AS no_data_turbines, CAST(NULL AS BIGINT) AS failed_turbines
FROM d
UNION ALL
SELECT NULL, CAST(sum(records) AS BIGINT), NULL,
       CAST(count(*) FILTER (WHERE records > 0) AS BIGINT), CAST(count(*) FILTER (WHERE records = 0) AS BIGINT), CAST(0 AS BIGINT)
FROM d
