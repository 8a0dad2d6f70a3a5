SELECT kafka_topic, kafka_partition, kafka_offset, device FROM ev
