w AS (SELECT *, make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start FROM ev WHERE topic IN ('gateway_access', 'media_access')),
act AS (SELECT topic, window_start, ip FROM w GROUP BY ALL HAVING count(*) > 5)
SELECT topic, window_start, ip, api, count(*) AS requests
FROM w SEMI JOIN act USING (topic, window_start, ip)
WHERE (topic = 'gateway_access' AND (is_sensitive OR is_login)) OR (topic = 'media_access' AND is_sensitive)
GROUP BY ALL
