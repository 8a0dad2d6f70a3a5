-- The rule texts are those of the fixed detection rule table, in trial order.
lg AS (SELECT *, make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start FROM ev WHERE topic = 'uic_login'),
prof AS (
  SELECT window_start, ip, count(*) AS requests, count(*) FILTER (WHERE status = '200') AS successes,
         count(*) - count(*) FILTER (WHERE status = '200') AS failures,
         CASE WHEN (count(*) - count(*) FILTER (WHERE status = '200')) = 0 OR (count(*)) = 0 THEN 0.0 ELSE ((20000 * (count(*) - count(*) FILTER (WHERE status = '200')) + (count(*))) // (2 * (count(*)))) / 100.0 END AS failure_pct,
         bool_or(allowlisted) AS allowlisted
  FROM lg GROUP BY window_start, ip),
hit AS (SELECT window_start, ip, CASE WHEN requests > 10 AND failure_pct > 80 THEN 'requests > 10 AND failure_pct > 80' END AS rule FROM prof WHERE NOT allowlisted)
SELECT 30::INTEGER AS window_seconds, window_start, ip, 'block' AS action, rule FROM hit WHERE rule IS NOT NULL
