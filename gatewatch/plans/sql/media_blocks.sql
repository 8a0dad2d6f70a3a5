-- The rule texts are those of the fixed detection rule table, in trial order.
md AS (SELECT *, make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start FROM ev WHERE topic = 'media_access'),
per_ip AS (
  SELECT window_start, ip, count(*) AS requests, count(DISTINCT api) AS api_count,
         count(*) FILTER (WHERE is_sensitive) AS sensitive_count,
         count(DISTINCT uid) AS uid_count, count(DISTINCT udid) AS udid_count, count(DISTINCT device) AS device_count,
         bool_or(allowlisted) AS allowlisted
  FROM md GROUP BY window_start, ip),
totals AS (SELECT window_start, sum(requests) AS total FROM per_ip GROUP BY window_start),
prof AS (
  SELECT window_start, ip, requests, api_count, sensitive_count, CASE WHEN (sensitive_count) = 0 OR (requests) = 0 THEN 0.0 ELSE ((20000 * (sensitive_count) + (requests)) // (2 * (requests))) / 100.0 END AS sensitive_pct,
         uid_count, udid_count, device_count, CASE WHEN (requests) = 0 OR (t.total) = 0 THEN 0.0 ELSE ((20000 * (requests) + (t.total)) // (2 * (t.total))) / 100.0 END AS traffic_pct, allowlisted
  FROM per_ip JOIN totals t USING (window_start) WHERE requests > 5),
hit AS (SELECT window_start, ip, CASE WHEN requests > 30 THEN 'requests > 30' WHEN udid_count > 20 AND traffic_pct > 5 THEN 'udid_count > 20 AND traffic_pct > 5' END AS rule FROM prof WHERE NOT allowlisted)
SELECT 30::INTEGER AS window_seconds, window_start, ip, 'block' AS action, rule FROM hit WHERE rule IS NOT NULL
