SELECT kafka_topic, kafka_partition, kafka_offset, topic, server_ip, ip, event_time, http_method, user_agent, api, params_raw, status, latency, raw FROM accepted
