-- Per user and identifier column: the most frequent value popularity over the user's operations, ties to the smallest.
WITH long AS (SELECT split, uid, attr, value FROM (UNPIVOT (SELECT split, uid, version, device1, device2, device_code1,
             device_code2, device_code3, mac1, ip1, wifi, ip1_sub FROM op_log)
         ON version, device1, device2, device_code1, device_code2, device_code3, mac1, ip1, wifi, ip1_sub
         INTO NAME attr VALUE value)),
pop AS (SELECT split, attr, value, count(DISTINCT uid) AS p FROM long GROUP BY ALL),
freq AS (SELECT l.uid, l.attr, pop.p, count(*) AS n FROM long l JOIN pop USING (split, attr, value) GROUP BY ALL),
best AS (SELECT uid, attr, p FROM (SELECT *, row_number() OVER (PARTITION BY uid, attr ORDER BY n DESC, p) AS k FROM freq)
         WHERE k = 1),
users AS (SELECT DISTINCT uid FROM op_log)
SELECT u.uid,
  CAST(coalesce(max(p) FILTER (WHERE attr = 'version'), 0) AS BIGINT) AS mode_version,
  CAST(coalesce(max(p) FILTER (WHERE attr = 'device1'), 0) AS BIGINT) AS mode_device1,
  CAST(coalesce(max(p) FILTER (WHERE attr = 'device2'), 0) AS BIGINT) AS mode_device2,
  CAST(coalesce(max(p) FILTER (WHERE attr = 'device_code1'), 0) AS BIGINT) AS mode_device_code1,
  CAST(coalesce(max(p) FILTER (WHERE attr = 'device_code2'), 0) AS BIGINT) AS mode_device_code2,
  CAST(coalesce(max(p) FILTER (WHERE attr = 'device_code3'), 0) AS BIGINT) AS mode_device_code3,
  CAST(coalesce(max(p) FILTER (WHERE attr = 'mac1'), 0) AS BIGINT) AS mode_mac1,
  CAST(coalesce(max(p) FILTER (WHERE attr = 'ip1'), 0) AS BIGINT) AS mode_ip1,
  CAST(coalesce(max(p) FILTER (WHERE attr = 'wifi'), 0) AS BIGINT) AS mode_wifi,
  CAST(coalesce(max(p) FILTER (WHERE attr = 'ip1_sub'), 0) AS BIGINT) AS mode_ip1_sub
FROM users u LEFT JOIN best b USING (uid)
GROUP BY u.uid
