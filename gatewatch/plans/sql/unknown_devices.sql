t AS (SELECT DISTINCT make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start, ip, udid FROM ev WHERE topic = 'gateway_access')
SELECT t.window_start, t.ip, count(*) AS udids, count(*) FILTER (WHERE p.udid IS NULL) AS unknown_udid_count
FROM t LEFT JOIN device_pool p ON p.day = CAST(t.window_start AS DATE) AND p.udid = t.udid AND t.udid <> ''
GROUP BY t.window_start, t.ip
