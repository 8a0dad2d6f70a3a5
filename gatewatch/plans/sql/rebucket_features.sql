stored AS (SELECT DISTINCT * FROM ip_features_5m),
labeled AS (SELECT *, strptime(hour || minute, '%Y%m%d%H%M') AS window_label FROM stored),
totals AS (SELECT window_label, sum(requests) AS total FROM labeled GROUP BY window_label),
screen AS (SELECT l.*, requests / t.total AS traffic_share FROM labeled l JOIN totals t USING (window_label) WHERE NOT allowlisted),
anchor AS (SELECT min(window_label) AS m FROM screen)
SELECT m + to_seconds((epoch_us(window_label) - epoch_us(m)) // 900000000 * 900) AS bucket_start, ip, count(*) AS rows,
       sum(requests)::BIGINT AS requests, sum(qps) AS qps, sum(sensitive_count)::BIGINT AS sensitive_count,
       sum(unknown_udid_count)::BIGINT AS unknown_udid_count, sum(sensitive_ratio) AS sensitive_ratio,
       sum(uids_per_udid) AS uids_per_udid, sum(requests_per_api) AS requests_per_api
FROM screen, anchor GROUP BY 1, 2
