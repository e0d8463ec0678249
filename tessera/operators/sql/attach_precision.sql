-- Precision of every current set and layout series from the lowest-ordinal catalog entry.
WITH snap AS (
  SELECT DISTINCT * FROM set_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM set_snapshots)
), cur AS (
  SELECT set_id FROM (SELECT set_id, arg_max(id_parts, position) AS p FROM snap GROUP BY set_id)
  WHERE length(trim(set_id)) > 0 AND coalesce(len(p), 0) >= 2
), first AS (
  SELECT set_id, series, arg_min(decimals, ordinal) AS decimals FROM set_series GROUP BY set_id, series
)
SELECT c.set_id, l.series, f.decimals::INTEGER AS decimals
FROM cur c CROSS JOIN (SELECT DISTINCT series FROM layout_columns) l
LEFT JOIN first f ON f.set_id = c.set_id AND f.series = l.series
