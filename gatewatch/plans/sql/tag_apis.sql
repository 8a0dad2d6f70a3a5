SELECT kafka_topic, kafka_partition, kafka_offset, api, is_sensitive, is_login FROM ev
