-- Per split, user and column: sums, max and mean of the degrees of the user's distinct values.
WITH long AS (
  SELECT split, uid, attr, value
  FROM (UNPIVOT (SELECT split, uid, device1, device2, mac1, mac2, ip1, wifi, geo_code, ip1_sub,
                        device_code1, device_code2, device_code3 FROM op_log)
        ON device1, device2, mac1, mac2, ip1, wifi, geo_code, ip1_sub, device_code1, device_code2, device_code3
        INTO NAME attr VALUE value)
), deg AS (
  SELECT split, attr, value, count(*) AS n_events, count(DISTINCT uid) AS n_users FROM long GROUP BY ALL
), edges AS (SELECT DISTINCT split, uid, attr, value FROM long),
users AS (SELECT DISTINCT split, uid FROM op_log),
cols AS (SELECT unnest(['device1', 'device2', 'mac1', 'mac2', 'ip1', 'wifi', 'geo_code', 'ip1_sub',
                        'device_code1', 'device_code2', 'device_code3']) AS attr),
agg AS (
  SELECT e.split, e.uid, e.attr, sum(d.n_events) AS ev, sum(d.n_users) AS us, max(d.n_users) AS mx, avg(d.n_users) AS mn
  FROM edges e JOIN deg d USING (split, attr, value) GROUP BY ALL
)
SELECT u.split, u.uid, c.attr,
       CAST(coalesce(a.ev, 0) AS BIGINT) AS events_sum, CAST(coalesce(a.us, 0) AS BIGINT) AS users_sum,
       CAST(coalesce(a.mx, -1) AS BIGINT) AS users_max, CAST(coalesce(a.mn, -1) AS DOUBLE) AS users_mean
FROM users u CROSS JOIN cols c LEFT JOIN agg a ON a.split = u.split AND a.uid = u.uid AND a.attr = c.attr
