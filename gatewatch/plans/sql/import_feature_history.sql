fields AS (
  SELECT hour, minute, list_transform(string_split(line, chr(9)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM feature_lines
)
SELECT DISTINCT try_cast(f[1] AS BIGINT) AS written_ms,
  f[2] AS ip,
  try_cast(f[3] AS BOOLEAN) AS allowlisted,
  try_cast(f[4] AS BIGINT) AS requests,
  try_cast(f[5] AS DOUBLE) AS qps,
  try_cast(f[6] AS BIGINT) AS udid_count,
  try_cast(f[7] AS BIGINT) AS uid_count,
  try_cast(f[8] AS BIGINT) AS device_count,
  try_cast(f[9] AS BIGINT) AS api_count,
  try_cast(f[10] AS BIGINT) AS sensitive_count,
  try_cast(f[11] AS BIGINT) AS unknown_udid_count,
  try_cast(f[12] AS DOUBLE) AS sensitive_ratio,
  try_cast(f[13] AS DOUBLE) AS udids_per_uid,
  try_cast(f[14] AS DOUBLE) AS uids_per_udid,
  try_cast(f[15] AS DOUBLE) AS requests_per_api,
  try_cast(f[16] AS BIGINT) AS iphone_count,
  try_cast(f[17] AS BIGINT) AS android_count,
  try_cast(f[18] AS BIGINT) AS web_count,
  try_cast(f[19] AS BIGINT) AS h5_count,
  hour, minute
FROM fields
WHERE len(f) = 19 AND f[2] <> '' AND f[3] IN ('true', 'false')
  AND len(list_filter([f[1], f[4], f[6], f[7], f[8], f[9], f[10], f[11], f[16], f[17], f[18], f[19]], lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL)) = 12
  AND len(list_filter([f[5], f[12], f[13], f[14], f[15]], lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity|NaN'))) = 5
