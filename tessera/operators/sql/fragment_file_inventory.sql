-- Fragment files indexed by set, series and day.
WITH dummy AS (SELECT 1), finv AS (
  SELECT path,
    CASE WHEN regexp_matches(path, '^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$')
          AND try_strptime(regexp_extract(path, '^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})', 3), '%Y-%m-%d') IS NOT NULL
         THEN 'fragment' ELSE 'leftover' END AS kind,
    CASE WHEN regexp_matches(path, '^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})')
         THEN regexp_extract(path, '^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) END AS set_id,
    CASE WHEN regexp_matches(path, '^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})')
         THEN regexp_extract(path, '^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})', 2) END AS series,
    try_strptime(regexp_extract(path, '^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})', 3), '%Y-%m-%d')::DATE AS day,
    length, modified_at
  FROM fragment_files
)
SELECT path, kind, set_id, series, day, length, modified_at FROM finv
