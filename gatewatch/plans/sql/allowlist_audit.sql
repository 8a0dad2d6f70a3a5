-- The rule texts are those of the fixed detection rule table, in trial order.
gw AS (SELECT *, make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start FROM ev WHERE topic = 'gateway_access'),
per_ip AS (
  SELECT window_start, ip, count(*) AS requests, count(DISTINCT api) AS api_count,
         count(*) FILTER (WHERE is_sensitive) AS sensitive_count, count(*) FILTER (WHERE is_login) AS login_count,
         count(DISTINCT uid) AS uid_count, count(DISTINCT udid) AS udid_count, count(DISTINCT device) AS device_count,
         bool_or(allowlisted) AS allowlisted
  FROM gw GROUP BY window_start, ip),
totals AS (SELECT window_start, sum(requests) AS total FROM per_ip GROUP BY window_start),
unknown AS (
  SELECT t.window_start, t.ip, count(*) FILTER (WHERE p.udid IS NULL) AS unk
  FROM (SELECT DISTINCT window_start, ip, udid FROM gw) t
  LEFT JOIN device_pool p ON p.day = CAST(t.window_start AS DATE) AND p.udid = t.udid AND t.udid <> ''
  GROUP BY t.window_start, t.ip),
prof AS (
  SELECT a.window_start, a.ip, requests, api_count, sensitive_count, login_count, uid_count, udid_count,
         CASE WHEN udid_count > 2 THEN u.unk ELSE 0 END AS unknown_udid_count, device_count,
         CASE WHEN (sensitive_count) = 0 OR (requests) = 0 THEN 0.0 ELSE ((20000 * (sensitive_count) + (requests)) // (2 * (requests))) / 100.0 END AS sensitive_pct,
         CASE WHEN (CASE WHEN udid_count > 2 THEN u.unk ELSE 0 END) = 0 OR (udid_count) = 0 THEN 0.0 ELSE ((20000 * (CASE WHEN udid_count > 2 THEN u.unk ELSE 0 END) + (udid_count)) // (2 * (udid_count))) / 100.0 END AS unknown_udid_pct,
         CASE WHEN (requests) = 0 OR (t.total) = 0 THEN 0.0 ELSE ((20000 * (requests) + (t.total)) // (2 * (t.total))) / 100.0 END AS traffic_pct, allowlisted
  FROM per_ip a JOIN totals t USING (window_start) JOIN unknown u ON u.window_start = a.window_start AND u.ip = a.ip
  WHERE requests > 5),
hit AS (SELECT window_start, ip, requests, CASE WHEN requests > 30 AND sensitive_pct > 90 THEN 'requests > 30 AND sensitive_pct > 90' WHEN udid_count > 30 THEN 'udid_count > 30' END AS rule FROM prof WHERE allowlisted)
SELECT window_start, ip, requests, rule FROM hit WHERE rule IS NOT NULL
