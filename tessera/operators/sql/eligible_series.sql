-- Directly archived series of current sets, judged on each series' lowest-ordinal entry.
WITH snap AS (
  SELECT DISTINCT * FROM set_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM set_snapshots)
), cur AS (
  SELECT set_id FROM (SELECT set_id, arg_max(id_parts, position) AS p FROM snap GROUP BY set_id)
  WHERE length(trim(set_id)) > 0 AND coalesce(len(p), 0) >= 2
), first AS (
  SELECT set_id, series, arg_min(dependencies, ordinal) AS deps FROM set_series GROUP BY set_id, series
)
SELECT set_id, series FROM first WHERE set_id IN (SELECT set_id FROM cur) AND coalesce(len(deps), 0) = 0
