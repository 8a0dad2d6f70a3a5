per_topic AS (SELECT kafka_topic, count(*) AS n FROM src GROUP BY kafka_topic)
SELECT c.kafka_topic, c.reason, count(*) AS records, count(*) / any_value(p.n) AS share
FROM classified c JOIN per_topic p USING (kafka_topic) WHERE c.reason IS NOT NULL GROUP BY c.kafka_topic, c.reason
