gw AS (SELECT *, make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS window_start FROM ev WHERE topic = 'gateway_access'),
per_ip AS (
  SELECT window_start, ip, bool_or(allowlisted) AS allowlisted, count(*) AS requests,
         count(DISTINCT udid) AS udid_count, count(DISTINCT uid) FILTER (WHERE uid NOT IN ('', '0')) AS uid_count,
         count(DISTINCT device) AS device_count, count(DISTINCT api) AS api_count,
         count(*) FILTER (WHERE is_sensitive) AS sensitive_count,
         count(*) FILTER (WHERE client_type = 'iphone') AS iphone_count, count(*) FILTER (WHERE client_type = 'android') AS android_count,
         count(*) FILTER (WHERE client_type = 'web') AS web_count, count(*) FILTER (WHERE client_type = 'h5') AS h5_count
  FROM gw GROUP BY window_start, ip),
unknown AS (
  SELECT t.window_start, t.ip, count(*) FILTER (WHERE p.udid IS NULL) AS unk
  FROM (SELECT DISTINCT window_start, ip, udid FROM gw) t
  LEFT JOIN device_pool p ON p.day = CAST(t.window_start AS DATE) AND p.udid = t.udid AND t.udid <> ''
  GROUP BY t.window_start, t.ip)
SELECT a.window_start, a.ip, allowlisted, requests, requests / 300.0 AS qps, udid_count, uid_count, device_count, api_count,
       sensitive_count, u.unk AS unknown_udid_count, sensitive_count / requests AS sensitive_ratio,
       CASE WHEN uid_count = 0 THEN NULL ELSE udid_count / uid_count END AS udids_per_uid,
       uid_count / udid_count AS uids_per_udid, requests / api_count AS requests_per_api,
       iphone_count, android_count, web_count, h5_count
FROM per_ip a JOIN unknown u ON u.window_start = a.window_start AND u.ip = a.ip
