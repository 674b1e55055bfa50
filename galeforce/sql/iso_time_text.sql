-- Maintenance dates and record times as ISO-8601 text.
SELECT maintenance_id,
  coalesce(strftime(last_maintenance_date, '%Y-%m-%d'), '') AS last_maintenance_text,
  coalesce(strftime(next_maintenance_date, '%Y-%m-%d'), '') AS next_maintenance_text,
  strftime(recorded_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS recorded_at_text
FROM maintenance_log
