copies AS (
  SELECT file_id, type, content FROM log_files
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY coalesce(strlen(content), 0) DESC, copied_at DESC) = 1
),
parts AS (
  SELECT file_id, type, unnest(string_split(content, chr(10))) AS line, generate_subscripts(string_split(content, chr(10)), 1) AS i,
         len(string_split(content, chr(10))) AS n
  FROM copies
),
lines AS (
  SELECT *, coalesce(sum(strlen(line) + 1) OVER (PARTITION BY file_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS position,
         list_transform(string_split(line, '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM parts
),
read_lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[3], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(f[3], '\d{14}') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS event_time,
    CASE WHEN regexp_full_match(f[9], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(f[9] AS DOUBLE) END AS latency
  FROM lines WHERE i < n AND len(f) = 9 AND type IN ('gateway_access', 'uic_login', 'media_access')
)
SELECT file_id, position, type AS topic, f[1] AS server_ip, f[2] AS ip, event_time, f[4] AS http_method, f[5] AS user_agent,
       f[6] AS api, f[7] AS params_raw, f[8] AS status, latency, line AS raw
FROM read_lines WHERE event_time IS NOT NULL AND isfinite(latency)
