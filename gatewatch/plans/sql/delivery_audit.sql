offs AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, count(*) AS copies, bool_and(value IS NULL) AS is_null,
         min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
  FROM log_records GROUP BY ALL)
SELECT kafka_topic, kafka_partition, sum(copies)::BIGINT AS deliveries, count(*) AS records,
       (sum(copies) - count(*))::BIGINT AS redelivered, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE is_null) AS null_values, min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM offs GROUP BY kafka_topic, kafka_partition
