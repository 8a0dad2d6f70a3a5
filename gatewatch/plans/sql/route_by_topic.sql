SELECT topic, kafka_topic, count(*) AS events, count(DISTINCT ip) AS ips FROM ev GROUP BY topic, kafka_topic
