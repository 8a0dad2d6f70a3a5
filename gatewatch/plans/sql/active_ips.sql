SELECT make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start, ip, count(*) AS requests FROM ev WHERE topic = 'gateway_access'
GROUP BY ALL HAVING count(*) > 5
