stored AS (SELECT DISTINCT * FROM ip_features_5m),
labeled AS (SELECT *, strptime(hour || minute, '%Y%m%d%H%M') AS window_label FROM stored),
totals AS (SELECT window_label, sum(requests) AS total FROM labeled GROUP BY window_label),
screen AS (SELECT l.*, requests / t.total AS traffic_share FROM labeled l JOIN totals t USING (window_label) WHERE NOT allowlisted)
SELECT window_label, 'qps' AS feature_a, 'qps' AS feature_b, count(*) AS n, avg(qps) AS mean_a, avg(qps) AS mean_b, covar_samp(qps, qps) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'qps' AS feature_a, 'sensitive_count' AS feature_b, count(*) AS n, avg(qps) AS mean_a, avg(sensitive_count) AS mean_b, covar_samp(qps, sensitive_count) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'qps' AS feature_a, 'unknown_udid_count' AS feature_b, count(*) AS n, avg(qps) AS mean_a, avg(unknown_udid_count) AS mean_b, covar_samp(qps, unknown_udid_count) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'qps' AS feature_a, 'sensitive_ratio' AS feature_b, count(*) AS n, avg(qps) AS mean_a, avg(sensitive_ratio) AS mean_b, covar_samp(qps, sensitive_ratio) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'qps' AS feature_a, 'uids_per_udid' AS feature_b, count(*) AS n, avg(qps) AS mean_a, avg(uids_per_udid) AS mean_b, covar_samp(qps, uids_per_udid) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'qps' AS feature_a, 'requests_per_api' AS feature_b, count(*) AS n, avg(qps) AS mean_a, avg(requests_per_api) AS mean_b, covar_samp(qps, requests_per_api) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'sensitive_count' AS feature_a, 'sensitive_count' AS feature_b, count(*) AS n, avg(sensitive_count) AS mean_a, avg(sensitive_count) AS mean_b, covar_samp(sensitive_count, sensitive_count) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'sensitive_count' AS feature_a, 'unknown_udid_count' AS feature_b, count(*) AS n, avg(sensitive_count) AS mean_a, avg(unknown_udid_count) AS mean_b, covar_samp(sensitive_count, unknown_udid_count) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'sensitive_count' AS feature_a, 'sensitive_ratio' AS feature_b, count(*) AS n, avg(sensitive_count) AS mean_a, avg(sensitive_ratio) AS mean_b, covar_samp(sensitive_count, sensitive_ratio) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'sensitive_count' AS feature_a, 'uids_per_udid' AS feature_b, count(*) AS n, avg(sensitive_count) AS mean_a, avg(uids_per_udid) AS mean_b, covar_samp(sensitive_count, uids_per_udid) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'sensitive_count' AS feature_a, 'requests_per_api' AS feature_b, count(*) AS n, avg(sensitive_count) AS mean_a, avg(requests_per_api) AS mean_b, covar_samp(sensitive_count, requests_per_api) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'unknown_udid_count' AS feature_a, 'unknown_udid_count' AS feature_b, count(*) AS n, avg(unknown_udid_count) AS mean_a, avg(unknown_udid_count) AS mean_b, covar_samp(unknown_udid_count, unknown_udid_count) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'unknown_udid_count' AS feature_a, 'sensitive_ratio' AS feature_b, count(*) AS n, avg(unknown_udid_count) AS mean_a, avg(sensitive_ratio) AS mean_b, covar_samp(unknown_udid_count, sensitive_ratio) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'unknown_udid_count' AS feature_a, 'uids_per_udid' AS feature_b, count(*) AS n, avg(unknown_udid_count) AS mean_a, avg(uids_per_udid) AS mean_b, covar_samp(unknown_udid_count, uids_per_udid) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'unknown_udid_count' AS feature_a, 'requests_per_api' AS feature_b, count(*) AS n, avg(unknown_udid_count) AS mean_a, avg(requests_per_api) AS mean_b, covar_samp(unknown_udid_count, requests_per_api) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'sensitive_ratio' AS feature_a, 'sensitive_ratio' AS feature_b, count(*) AS n, avg(sensitive_ratio) AS mean_a, avg(sensitive_ratio) AS mean_b, covar_samp(sensitive_ratio, sensitive_ratio) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'sensitive_ratio' AS feature_a, 'uids_per_udid' AS feature_b, count(*) AS n, avg(sensitive_ratio) AS mean_a, avg(uids_per_udid) AS mean_b, covar_samp(sensitive_ratio, uids_per_udid) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'sensitive_ratio' AS feature_a, 'requests_per_api' AS feature_b, count(*) AS n, avg(sensitive_ratio) AS mean_a, avg(requests_per_api) AS mean_b, covar_samp(sensitive_ratio, requests_per_api) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'uids_per_udid' AS feature_a, 'uids_per_udid' AS feature_b, count(*) AS n, avg(uids_per_udid) AS mean_a, avg(uids_per_udid) AS mean_b, covar_samp(uids_per_udid, uids_per_udid) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'uids_per_udid' AS feature_a, 'requests_per_api' AS feature_b, count(*) AS n, avg(uids_per_udid) AS mean_a, avg(requests_per_api) AS mean_b, covar_samp(uids_per_udid, requests_per_api) AS covariance FROM screen GROUP BY window_label
UNION ALL SELECT window_label, 'requests_per_api' AS feature_a, 'requests_per_api' AS feature_b, count(*) AS n, avg(requests_per_api) AS mean_a, avg(requests_per_api) AS mean_b, covar_samp(requests_per_api, requests_per_api) AS covariance FROM screen GROUP BY window_label
