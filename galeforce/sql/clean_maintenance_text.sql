-- Maintenance text as each export profile stores it.
WITH m AS (
  SELECT *, length(maintenance_notes) - length(replace(maintenance_notes, '?', '')) > 3 AS notes_garbled,
            length(technician_name) - length(replace(technician_name, '?', '')) > 3 AS tech_garbled,
            coalesce(right(turbine_id, 1), '') AS c
  FROM maintenance_log)
SELECT maintenance_id,
  CASE WHEN maintenance_notes IS NULL THEN 'Regular maintenance completed successfully'
       WHEN notes_garbled THEN 'Maintenance completed successfully' ELSE maintenance_notes END AS notes_full,
  CASE WHEN technician_name IS NULL OR tech_garbled THEN 'Technician_' || c ELSE technician_name END AS technician_full,
  'Regular maintenance completed successfully' AS notes_clean,
  'Technician_' || c AS technician_clean,
  coalesce(maintenance_notes, 'Regular maintenance completed') AS notes_varied,
  coalesce(technician_name, 'Tech_' || c) AS technician_varied
FROM m
