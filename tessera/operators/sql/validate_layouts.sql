-- Problems in the archive layouts.
WITH lc AS (SELECT DISTINCT * FROM layout_columns)
SELECT archive_type, NULL::VARCHAR AS series, 'no_columns' AS problem FROM archive_layouts
  WHERE archive_type NOT IN (SELECT archive_type FROM lc)
UNION ALL
SELECT archive_type, series, 'duplicate_series' FROM lc
  WHERE series IN (SELECT series FROM lc GROUP BY series HAVING count(*) > 1)
UNION ALL
SELECT archive_type, series, 'unresolvable' FROM lc WHERE length(trim(title)) = 0 AND source_index < 0
UNION ALL
SELECT archive_type, NULL, 'no_time' FROM archive_layouts WHERE length(trim(coalesce(time_title, ''))) = 0 AND time_index < 0
UNION ALL
SELECT DISTINCT archive_type, NULL, 'unknown_type' FROM lc WHERE archive_type NOT IN (SELECT archive_type FROM archive_layouts)
