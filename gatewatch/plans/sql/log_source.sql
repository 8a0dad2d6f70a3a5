SELECT kafka_topic, kafka_partition, kafka_offset, kafka_ts, value FROM src
