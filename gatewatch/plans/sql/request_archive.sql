gw AS (SELECT *, make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start FROM ev WHERE topic = 'gateway_access'),
act AS (SELECT window_start, ip FROM gw GROUP BY ALL HAVING count(*) > 5),
num AS (
  SELECT window_start, ip, raw,
         row_number() OVER (PARTITION BY window_start, ip ORDER BY event_time, raw, kafka_topic, kafka_partition, kafka_offset) - 1 AS seq,
         count(*) OVER (PARTITION BY window_start, ip) AS n
  FROM gw SEMI JOIN act USING (window_start, ip))
SELECT window_start, ip, ip || ':' || (epoch_us(window_start) // 1000)::VARCHAR || ':' || lpad(seq::VARCHAR, length(n::VARCHAR)::INTEGER, '0') AS row_key, raw
FROM num
