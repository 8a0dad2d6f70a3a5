-- Accepted access events with identities, devices, API tags and allowlist
-- flags, stated directly from the record format (DuckDB dialect). The CTE
-- names are used by the per-query reference statements.
src AS (
  SELECT kafka_topic, kafka_partition, kafka_offset,
         any_value(kafka_ts) AS kafka_ts, any_value(value) AS value
  FROM log_records
  GROUP BY kafka_topic, kafka_partition, kafka_offset
),
env AS (
  SELECT *,
    (value IS NULL OR regexp_full_match(value, '\s*')) AS is_blank,
    coalesce(json_valid(value) AND try(json_type(value)) = 'OBJECT', false) AS is_obj
  FROM src
),
env2 AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(value, '$.type') END AS typ,
    CASE WHEN is_obj THEN coalesce(json_type(value, '$.message') = 'VARCHAR', false) ELSE false END AS msg_ok,
    CASE WHEN is_obj THEN try_strptime(json_extract_string(value, '$."@timestamp"'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS shipped_at
  FROM env
),
env3 AS (
  SELECT *,
    CASE WHEN msg_ok THEN json_extract_string(value, '$.message') END AS message
  FROM env2
),
fld AS (
  SELECT *,
    string_split(message, '|') AS raw_fields,
    list_transform(string_split(message, '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM env3
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[3], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(f[3], '\d{14}') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS event_time,
    CASE WHEN regexp_full_match(f[9], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(f[9] AS DOUBLE) END AS latency
  FROM fld
),
classified AS (
  SELECT *,
    CASE
      WHEN is_blank THEN 'blank'
      WHEN NOT is_obj THEN 'bad_json'
      WHEN typ IS NULL OR typ NOT IN ('gateway_access', 'uic_login', 'media_access') THEN 'unknown_type'
      WHEN NOT msg_ok OR message IS NULL THEN 'no_message'
      WHEN len(raw_fields) <> 9 THEN 'field_count'
      WHEN latency IS NULL OR NOT isfinite(latency) THEN 'bad_latency'
      WHEN event_time IS NULL
        OR (shipped_at IS NOT NULL
            AND abs(epoch_us(event_time) - epoch_us(shipped_at) - 28800000000) > 600 * 1000000) THEN 'bad_time'
    END AS reason
  FROM typed
),
accepted AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, kafka_ts, typ AS topic,
         f[1] AS server_ip, f[2] AS ip, event_time, f[4] AS http_method, f[5] AS user_agent,
         f[6] AS api, f[7] AS params_raw, f[8] AS status, latency, message AS raw
  FROM classified WHERE reason IS NULL
),
pieces AS (
  SELECT *,
    list_transform(
      list_filter(string_split_regex(params_raw, '[&;]'), lambda p: p <> ''),
      lambda p: {
        'k': try(url_decode(replace(CASE WHEN strpos(p, '=') > 0 THEN p[1:strpos(p, '=') - 1] ELSE p END, '+', '%20'))),
        'v': try(url_decode(replace(CASE WHEN strpos(p, '=') > 0 THEN p[strpos(p, '=') + 1:] END, '+', '%20'))),
        'has_v': strpos(p, '=') > 0
      }) AS kv
  FROM accepted
),
pieces2 AS (
  SELECT *,
    len(list_filter(kv, lambda e: e.k IS NULL OR (e.has_v AND e.v IS NULL))) > 0 AS bad_params,
    list_filter(kv, lambda e: e.k = 'parameters')[1].v AS media_json,
    len(list_filter(kv, lambda e: e.k = 'parameters')) > 0 AS has_media_json
  FROM pieces
),
ids AS (
  SELECT *,
    regexp_extract(user_agent, '\(([^)]*)\)', 1) AS agent_inner,
    list_filter(list_transform(string_split(regexp_extract(user_agent, '\(([^)]*)\)', 1), ';'),
                lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: t <> '') AS tokens,
    coalesce(json_valid(media_json) AND try(json_type(media_json)) = 'OBJECT', false) AS media_obj
  FROM pieces2
),
params AS (
  SELECT *,
    CASE WHEN bad_params THEN NULL ELSE list_filter(kv, lambda e: e.k = 'uid')[-1].v END AS q_uid,
    CASE WHEN bad_params THEN NULL ELSE list_filter(kv, lambda e: e.k = 'udid')[-1].v END AS q_udid,
    CASE WHEN bad_params THEN NULL ELSE list_filter(kv, lambda e: e.k = 'client_type')[-1].v END AS q_client_type,
    CASE WHEN bad_params THEN NULL
         WHEN has_media_json THEN CASE WHEN media_obj THEN json_extract_string(media_json, '$.uid') END
         ELSE list_filter(kv, lambda e: e.k = 'uid')[-1].v END AS m_uid,
    CASE WHEN bad_params THEN NULL
         WHEN has_media_json THEN CASE WHEN media_obj THEN json_extract_string(media_json, '$.udid') END
         ELSE list_filter(kv, lambda e: e.k = 'udid')[-1].v END AS m_udid
  FROM ids
),
ev AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, kafka_ts, topic, server_ip, ip, event_time,
    http_method, user_agent, api, params_raw, status, latency, raw,
    CASE WHEN topic = 'media_access' THEN coalesce(m_uid, '') ELSE coalesce(q_uid, '') END AS uid,
    CASE WHEN topic = 'media_access' THEN coalesce(m_udid, '')
         WHEN user_agent = 'mall/nodejs' THEN coalesce(q_udid, '')
         ELSE coalesce(list_filter(tokens, lambda t: starts_with(t, 'udid/') OR starts_with(t, 'Udid/'))[1][6:], '') END AS udid,
    CASE WHEN topic = 'media_access' THEN '' ELSE coalesce(q_client_type, '') END AS client_type,
    CASE WHEN starts_with(user_agent, 'Mall_iPhone') AND agent_inner <> ''
         THEN array_to_string(list_transform(
                list_filter(tokens, lambda t: NOT (starts_with(t, 'sid') OR starts_with(t, 'ts'))), lambda t: t || ';'), '')
         ELSE user_agent END AS device,
    (api IN (SELECT api FROM api_catalog) OR contains(api, '/xxxx/xxxxx')) AS is_sensitive,
    (api IN (SELECT api FROM api_catalog WHERE kind = 'login') OR contains(api, '/xxxx/xxxxx')) AS is_login,
    (NOT ip IN (SELECT entry FROM allowlist WHERE kind = 'probe')
      AND (ip IN (SELECT entry FROM allowlist WHERE kind = 'exact')
           OR (contains(ip, '.') AND split_part(ip, '.', 1) || '.' || split_part(ip, '.', 2) || '.0.0'
               IN (SELECT entry FROM allowlist WHERE kind = 'subnet')))) AS allowlisted
  FROM params
)
