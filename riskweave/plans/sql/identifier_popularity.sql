-- Every operation with, per identifier column, the distinct users of its split sharing its value.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM op_log),
long AS (SELECT rid, split, attr, value FROM (UNPIVOT (SELECT rid, split, version, device1, device2, device_code1,
             device_code2, device_code3, mac1, ip1, wifi, ip1_sub, ip2, ip2_sub FROM r)
         ON version, device1, device2, device_code1, device_code2, device_code3, mac1, ip1, wifi, ip1_sub, ip2, ip2_sub
         INTO NAME attr VALUE value)),
pop AS (SELECT l.split, l.attr, l.value, count(DISTINCT r.uid) AS p FROM long l JOIN r USING (rid) GROUP BY ALL),
lp AS (SELECT l.rid, l.attr, pop.p FROM long l JOIN pop USING (split, attr, value))
SELECT r.uid, r.split,
  CAST(max(p) FILTER (WHERE attr = 'version') AS BIGINT) AS pop_version,
  CAST(max(p) FILTER (WHERE attr = 'device1') AS BIGINT) AS pop_device1,
  CAST(max(p) FILTER (WHERE attr = 'device2') AS BIGINT) AS pop_device2,
  CAST(max(p) FILTER (WHERE attr = 'device_code1') AS BIGINT) AS pop_device_code1,
  CAST(max(p) FILTER (WHERE attr = 'device_code2') AS BIGINT) AS pop_device_code2,
  CAST(max(p) FILTER (WHERE attr = 'device_code3') AS BIGINT) AS pop_device_code3,
  CAST(max(p) FILTER (WHERE attr = 'mac1') AS BIGINT) AS pop_mac1,
  CAST(max(p) FILTER (WHERE attr = 'ip1') AS BIGINT) AS pop_ip1,
  CAST(max(p) FILTER (WHERE attr = 'wifi') AS BIGINT) AS pop_wifi,
  CAST(max(p) FILTER (WHERE attr = 'ip1_sub') AS BIGINT) AS pop_ip1_sub,
  CAST(max(p) FILTER (WHERE attr = 'ip2') AS BIGINT) AS pop_ip2,
  CAST(max(p) FILTER (WHERE attr = 'ip2_sub') AS BIGINT) AS pop_ip2_sub
FROM r LEFT JOIN lp USING (rid)
GROUP BY r.rid, r.uid, r.split
