-- Runs of consecutive days without a finished fragment file, per set and series.
WITH days AS (
  SELECT DISTINCT
    regexp_extract(path, '^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 1) AS set_id,
    regexp_extract(path, '^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 2) AS series,
    try_strptime(regexp_extract(path, '^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 3), '%Y-%m-%d')::DATE AS day
  FROM fragment_files
  WHERE regexp_matches(path, '^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$')
), valid AS (
  SELECT * FROM days WHERE day IS NOT NULL
), ordered AS (
  SELECT set_id, series, day, lag(day) OVER (PARTITION BY set_id, series ORDER BY day) AS prev_day FROM valid
)
SELECT set_id, series,
       CAST(prev_day + INTERVAL 1 DAY AS DATE) AS first_missing,
       CAST(day - INTERVAL 1 DAY AS DATE) AS last_missing,
       CAST(date_diff('day', prev_day, day) - 1 AS BIGINT) AS n_days
FROM ordered
WHERE date_diff('day', prev_day, day) > 1
