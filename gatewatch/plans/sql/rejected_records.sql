SELECT kafka_topic, kafka_partition, kafka_offset, value, reason FROM classified WHERE reason IS NOT NULL
