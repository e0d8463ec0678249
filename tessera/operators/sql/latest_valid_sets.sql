-- Current set list: latest snapshot, last position per set, valid entries only.
WITH snap AS (
  SELECT DISTINCT * FROM set_snapshots
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM set_snapshots)
), winner AS (
  SELECT set_id, arg_max(id_parts, position) AS id_parts FROM snap GROUP BY set_id
)
SELECT set_id, id_parts, upper(id_parts[1] || id_parts[2]) AS symbol
FROM winner
WHERE length(trim(set_id)) > 0 AND coalesce(len(id_parts), 0) >= 2
