SELECT DISTINCT strptime(hour || minute, '%Y%m%d%H%M') AS window_label, * FROM ip_features_5m
WHERE strptime(hour || minute, '%Y%m%d%H%M') >= TIMESTAMP '2026-03-01 22:00:00'
  AND strptime(hour || minute, '%Y%m%d%H%M') < TIMESTAMP '2026-03-01 23:00:00'
