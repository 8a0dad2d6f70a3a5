tried AS (
  SELECT *, coalesce(regexp_replace(status, '^\s+|\s+$', '', 'g') = '200', false) AS success
  FROM login_history WHERE regexp_replace(uid, '^\s+|\s+$', '', 'g') <> '' AND uid <> '0'
)
SELECT s.login_id, s.uid, s.ip, s.login_time, count(*) AS failures, count(DISTINCT f.ip) AS failing_ips,
       coalesce(bool_or(f.ip = s.ip), false) AS known_attacker
FROM tried s JOIN tried f ON f.uid = s.uid AND NOT f.success
  AND f.login_time < s.login_time AND f.login_time >= s.login_time - INTERVAL 300 SECOND
WHERE s.success
GROUP BY s.login_id, s.uid, s.ip, s.login_time
HAVING count(*) > 5
