-- Rate-limited share of distinct attempts per UTC hour.
SELECT date_trunc('hour', requested_at) AS window_start, count(*) AS n_attempts,
  count(*) FILTER (WHERE http_status = 429) AS n_429,
  (count(*) FILTER (WHERE http_status = 429))::DOUBLE / count(*) AS share_429
FROM (SELECT DISTINCT * FROM fetch_log) GROUP BY ALL
