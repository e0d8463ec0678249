-- For each derived series of a current set, whether each input is archived for the set.
WITH snap AS (
  SELECT DISTINCT * FROM set_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM set_snapshots)
), cur AS (
  SELECT set_id FROM (SELECT set_id, arg_max(id_parts, position) AS p FROM snap GROUP BY set_id)
  WHERE length(trim(set_id)) > 0 AND coalesce(len(p), 0) >= 2
), ss AS (SELECT * FROM set_series WHERE set_id IN (SELECT set_id FROM cur)),
d AS (SELECT DISTINCT set_id, series, unnest(dependencies) AS dependency FROM ss WHERE coalesce(len(dependencies), 0) > 0)
SELECT d.set_id, d.series, d.dependency,
  EXISTS (SELECT 1 FROM ss p WHERE p.set_id = d.set_id AND p.series = d.dependency
          AND coalesce(len(p.dependencies), 0) = 0
          AND p.series IN (SELECT series FROM layout_columns)) AS archived
FROM d
