per_ip AS (SELECT topic, make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start, ip, count(*) AS n FROM ev GROUP BY ALL)
SELECT topic, window_start, sum(n)::BIGINT AS events, count(*) AS ips, count(*) FILTER (WHERE n > 5) AS active_ips
FROM per_ip GROUP BY topic, window_start
