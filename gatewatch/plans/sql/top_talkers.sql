per_ip AS (SELECT make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS window_start, ip, count(*) AS requests FROM ev WHERE topic = 'gateway_access' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, ip) AS rank,
                  requests / sum(requests) OVER (PARTITION BY window_start) AS share FROM per_ip)
SELECT window_start, rank::INTEGER AS rank, ip, requests, share FROM ranked WHERE rank <= 10
