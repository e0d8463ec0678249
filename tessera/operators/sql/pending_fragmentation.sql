-- Needed, incomplete archives with a settled raw file.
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
), work AS (SELECT DISTINCT set_id, archive_type, day FROM req), expected AS (
  SELECT w.set_id, w.archive_type, w.day, lc.series,
         'fragments/' || w.set_id || '/' || lc.series || '/' || strftime(w.day, '%Y-%m-%d') || '.zip' AS path
  FROM work w JOIN lc ON lc.archive_type = w.archive_type
), compl AS (
  SELECT w.set_id, w.archive_type, w.day,
    count(e.series) AS n_expected,
    count(f.path) AS n_found
  FROM work w
  LEFT JOIN expected e ON e.set_id = w.set_id AND e.archive_type = w.archive_type AND e.day = w.day
  LEFT JOIN (SELECT DISTINCT path FROM fragment_files) f ON f.path = e.path
  GROUP BY w.set_id, w.archive_type, w.day
), lay AS (SELECT * FROM archive_layouts),
inv AS (
  SELECT r.path, r.modified_at, r.length,
    CASE WHEN c.t IS NOT NULL THEN 'canonical' WHEN l.t IS NOT NULL AND s.set_id IS NOT NULL THEN 'legacy' END AS layout,
    CASE WHEN c.t IS NOT NULL THEN c.set_id WHEN l.t IS NOT NULL THEN s.set_id END AS set_id,
    CASE WHEN c.t IS NOT NULL THEN c.t WHEN s.set_id IS NOT NULL THEN l.t END AS archive_type,
    CASE WHEN c.t IS NOT NULL THEN c.day WHEN s.set_id IS NOT NULL THEN l.day END AS day,
    CASE WHEN contains(regexp_extract(r.path, '([^/]*)$', 1), '.')
         THEN regexp_extract(r.path, '\.([^./]*)$', 1) ELSE '' END AS extension
  FROM raw_archives r
  LEFT JOIN (SELECT c0i.* FROM (
    SELECT path, regexp_extract(path, '^archives/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.([^/.]+)$', 1) AS set_id,
           regexp_extract(path, '^archives/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.([^/.]+)$', 2) AS t,
           try_strptime(regexp_extract(path, '^archives/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.([^/.]+)$', 3), '%Y-%m-%d')::DATE AS day
    FROM raw_archives
    WHERE regexp_matches(path, '^archives/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.([^/.]+)$')) c0i
    WHERE c0i.t IN (SELECT archive_type FROM lay) AND c0i.day IS NOT NULL) c ON c.path = r.path
  LEFT JOIN (
    SELECT x.path, x.sym, x.day, lay.archive_type AS t FROM (
      SELECT path,
        regexp_extract(path, '^legacy/([^/]+)/([^/]+)/([^/]+)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 1) AS sym,
        regexp_extract(path, '^legacy/([^/]+)/([^/]+)/([^/]+)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 2) AS dir,
        regexp_extract(path, '^legacy/([^/]+)/([^/]+)/([^/]+)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 3) AS stem,
        try_strptime(regexp_extract(path, '^legacy/([^/]+)/([^/]+)/([^/]+)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 4), '%Y-%m-%d')::DATE AS day
      FROM raw_archives
      WHERE regexp_matches(path, '^legacy/([^/]+)/([^/]+)/([^/]+)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$')
    ) x JOIN lay ON lay.legacy_dir = x.dir AND x.stem = x.sym || '-' || lay.legacy_kind
    WHERE x.day IS NOT NULL
  ) l ON l.path = r.path
  LEFT JOIN (SELECT symbol, min(set_id) AS set_id FROM cur GROUP BY symbol) s ON s.symbol = l.sym
)
SELECT DISTINCT c.set_id, c.archive_type, c.day FROM compl c JOIN inv i ON i.set_id = c.set_id AND i.archive_type = c.archive_type AND i.day = c.day
WHERE NOT (c.n_found = c.n_expected AND c.n_expected > 0) AND i.modified_at <= TIMESTAMPTZ '2026-03-01 05:58:00+00'
