SELECT kafka_topic, kafka_partition, kafka_offset, topic, ip, event_time FROM ev WHERE topic <> kafka_topic
