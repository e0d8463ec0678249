-- Coverage range at the minimum timeframe of each eligible series.
WITH snap AS (
  SELECT DISTINCT * FROM set_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM set_snapshots)
), cur AS (
  SELECT set_id, p AS id_parts, upper(p[1] || p[2]) AS symbol
  FROM (SELECT set_id, arg_max(id_parts, position) AS p FROM snap GROUP BY set_id)
  WHERE length(trim(set_id)) > 0 AND coalesce(len(p), 0) >= 2
), first AS (
  SELECT set_id, series, arg_min(dependencies, ordinal) AS deps FROM set_series GROUP BY set_id, series
), elig AS (
  SELECT set_id, series FROM first WHERE set_id IN (SELECT set_id FROM cur) AND coalesce(len(deps), 0) = 0
), cov AS (
  SELECT e.set_id, e.series, r.range_start, r.range_end
  FROM elig e JOIN (SELECT DISTINCT * FROM series_ranges) r
    ON r.set_id = e.set_id AND r.series = e.series AND r.timeframe_ms = 60000
  WHERE r.range_end IS NOT NULL
), days AS (
  SELECT set_id, series, CAST(d AS DATE) AS day
  FROM cov, range(CAST(CAST(range_end AS DATE) AS TIMESTAMP), TIMESTAMP '2026-03-01', INTERVAL 1 DAY) t(d)
), lc AS (SELECT DISTINCT archive_type, column_ordinal, series, title, source_index FROM layout_columns),
req AS (
  SELECT d.set_id, d.series, d.day, lc.archive_type FROM days d JOIN lc ON lc.series = d.series
), work AS (SELECT DISTINCT set_id, archive_type, day FROM req)
SELECT set_id, series, range_start, range_end FROM cov
