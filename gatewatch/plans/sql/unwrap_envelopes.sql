SELECT kafka_topic, kafka_partition, kafka_offset, typ AS topic, message, shipped_at FROM classified WHERE reason IS NULL OR reason IN ('field_count', 'bad_latency', 'bad_time')
