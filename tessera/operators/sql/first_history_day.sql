-- Day history starts per set and archive type, from the last matched series; null if any lacks a range.
WITH lc AS (SELECT DISTINCT archive_type, column_ordinal, series FROM layout_columns),
m AS (
  SELECT DISTINCT s.set_id, s.series, lc.archive_type, lc.column_ordinal
  FROM set_series s JOIN lc ON lc.series = s.series
), r AS (SELECT DISTINCT set_id, series, range_start FROM series_ranges WHERE timeframe_ms = 60000)
SELECT m.set_id, m.archive_type,
  CASE WHEN bool_and(r.range_start IS NOT NULL)
       THEN CAST(timezone('UTC', arg_max(r.range_start, m.column_ordinal)) AS DATE) END AS day
FROM m LEFT JOIN r ON r.set_id = m.set_id AND r.series = m.series
GROUP BY m.set_id, m.archive_type
