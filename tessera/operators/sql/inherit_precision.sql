-- Legacy precision: an unlisted series takes the last listed non-null precision before it.
WITH snap AS (
  SELECT DISTINCT * FROM set_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM set_snapshots)
), cur AS (
  SELECT set_id FROM (SELECT set_id, arg_max(id_parts, position) AS p FROM snap GROUP BY set_id)
  WHERE length(trim(set_id)) > 0 AND coalesce(len(p), 0) >= 2
), first AS (
  SELECT set_id, series, arg_min(decimals, ordinal) AS decimals FROM set_series GROUP BY set_id, series
), lc AS (SELECT DISTINCT archive_type, column_ordinal, series FROM layout_columns),
pairs AS (
  SELECT c.set_id, lc.archive_type, lc.column_ordinal, lc.series, f.decimals, f.set_id IS NOT NULL AS listed
  FROM cur c CROSS JOIN lc LEFT JOIN first f ON f.set_id = c.set_id AND f.series = lc.series
)
SELECT p.set_id, p.archive_type, p.series,
  (CASE WHEN p.listed THEN p.decimals ELSE (
     SELECT arg_max(q.decimals, q.column_ordinal) FROM pairs q
     WHERE q.set_id = p.set_id AND q.archive_type = p.archive_type AND q.column_ordinal < p.column_ordinal
       AND q.listed AND q.decimals IS NOT NULL) END)::INTEGER AS decimals
FROM pairs p
