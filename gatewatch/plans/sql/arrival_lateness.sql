lat AS (
  SELECT topic, (epoch_us(kafka_ts) - (epoch_us(event_time) - 28800000000)) / 1000000.0 AS lateness_s FROM ev)
SELECT topic,
  CASE WHEN lateness_s < 0 THEN 'early' WHEN lateness_s < 5 THEN '0-5s' WHEN lateness_s < 60 THEN '5-60s'
       WHEN lateness_s < 600 THEN '60-600s' ELSE '600s+' END AS bucket,
  count(*) AS events, max(lateness_s) AS max_lateness_s
FROM lat GROUP BY ALL
