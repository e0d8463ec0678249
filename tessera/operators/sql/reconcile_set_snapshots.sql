-- Diff of the previous and the latest snapshot by set_id.
WITH s AS (SELECT DISTINCT * FROM set_snapshots),
inst AS (SELECT snapshot_at, dense_rank() OVER (ORDER BY snapshot_at DESC) AS rk FROM (SELECT DISTINCT snapshot_at FROM s)),
new AS (SELECT set_id, arg_max(id_parts, position) AS parts FROM s JOIN inst USING (snapshot_at) WHERE rk = 1 GROUP BY set_id),
old AS (SELECT set_id, arg_max(id_parts, position) AS parts FROM s JOIN inst USING (snapshot_at) WHERE rk = 2 GROUP BY set_id)
SELECT coalesce(new.set_id, old.set_id) AS set_id,
  CASE WHEN old.set_id IS NULL THEN 'added' WHEN new.set_id IS NULL THEN 'removed' ELSE 'kept' END AS change,
  coalesce(new.parts, old.parts) AS id_parts
FROM new FULL OUTER JOIN old ON new.set_id = old.set_id
