-- Data files whose latest add or remove in the commit log is an add.
WITH a AS (
  SELECT table_name, CAST(regexp_extract(commit_file, '(\d+)\.json$', 1) AS BIGINT) AS version, json_keys(action)[1] AS kind,
    CAST(action AS JSON) AS j
  FROM table_commit_log
), f AS (
  SELECT table_name, version, kind, json_extract_string(j, '$.' || kind || '.path') AS path, j FROM a WHERE kind IN ('add', 'remove')
), l AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, path ORDER BY version DESC) AS n FROM f
)
SELECT table_name, path, version AS added_version, CAST(json_extract_string(j, '$.add.size') AS BIGINT) AS size_bytes,
  CAST(json_extract_string(CAST(json_extract_string(j, '$.add.stats') AS JSON), '$.numRecords') AS BIGINT) AS record_count
FROM l WHERE n = 1 AND kind = 'add'
