SELECT kafka_topic, kafka_partition, kafka_offset, topic, uid, udid, client_type FROM ev
