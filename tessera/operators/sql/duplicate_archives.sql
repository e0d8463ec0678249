-- Archive keys with several raw files and whether their bytes are identical.
WITH snap AS (
  SELECT DISTINCT * FROM set_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM set_snapshots)
), cur AS (
  SELECT set_id, p AS id_parts, upper(p[1] || p[2]) AS symbol
  FROM (SELECT set_id, arg_max(id_parts, position) AS p FROM snap GROUP BY set_id)
  WHERE length(trim(set_id)) > 0 AND coalesce(len(p), 0) >= 2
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
SELECT i.set_id, i.archive_type, i.day, count(*) AS n_files, list(i.path ORDER BY i.path) AS paths, count(DISTINCT r.content) = 1 AS identical
FROM inv i JOIN raw_archives r ON r.path = i.path WHERE i.set_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
