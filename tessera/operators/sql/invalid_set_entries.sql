-- Snapshot entries that are blank, too short, or superseded by a later position.
WITH s AS (SELECT DISTINCT * FROM set_snapshots),
m AS (SELECT *, max(position) OVER (PARTITION BY snapshot_at, set_id) AS last_pos FROM s)
SELECT snapshot_at, position, set_id,
  CASE WHEN length(trim(set_id)) = 0 THEN 'blank_id'
       WHEN coalesce(len(id_parts), 0) < 2 THEN 'too_few_parts'
       WHEN position < last_pos THEN 'superseded' END AS reason
FROM m
WHERE length(trim(set_id)) = 0 OR coalesce(len(id_parts), 0) < 2 OR position < last_pos
