stored AS (SELECT DISTINCT * FROM ip_features_5m),
labeled AS (SELECT *, strptime(hour || minute, '%Y%m%d%H%M') AS window_label FROM stored),
totals AS (SELECT window_label, sum(requests) AS total FROM labeled GROUP BY window_label),
screen AS (SELECT l.*, requests / t.total AS traffic_share FROM labeled l JOIN totals t USING (window_label) WHERE NOT allowlisted)
SELECT window_label, ip, written_ms, requests_per_api, uids_per_udid FROM screen WHERE requests_per_api > 100 OR uids_per_udid > 10
