-- Per split, user and ordered identifier pair: sum, max and mean of the fan-outs of the user's distinct centre values.
WITH cols(name, grp) AS (VALUES ('device1','B'),('device2','B'),('mac1','B'),('mac2','B'),('ip1','B'),('wifi','B'),
        ('geo_code','B'),('ip1_sub','B'),('device_code1','C'),('device_code2','C'),('device_code3','C')),
pairs AS (SELECT x.name AS a, y.name AS b FROM cols x, cols y
          WHERE (x.grp = 'B' AND y.grp = 'B' AND strpos(y.name, x.name) = 0) OR x.grp <> y.grp),
r AS (SELECT row_number() OVER () AS rid, * FROM op_log),
long AS (SELECT rid, split, uid, attr, value FROM (UNPIVOT (SELECT rid, split, uid, device1, device2, mac1, mac2, ip1,
             wifi, geo_code, ip1_sub, device_code1, device_code2, device_code3 FROM r)
         ON device1, device2, mac1, mac2, ip1, wifi, geo_code, ip1_sub, device_code1, device_code2, device_code3
         INTO NAME attr VALUE value)),
fan AS (
  SELECT la.split, p.a, p.b, la.value, count(DISTINCT lb.value) AS f
  FROM long la JOIN pairs p ON la.attr = p.a LEFT JOIN long lb ON lb.rid = la.rid AND lb.attr = p.b
  GROUP BY ALL
),
edges AS (SELECT DISTINCT split, uid, attr, value FROM long),
agg AS (
  SELECT e.split, e.uid, f.a, f.b, sum(f.f) AS s, max(f.f) AS m, avg(f.f) AS mn
  FROM edges e JOIN fan f ON f.split = e.split AND f.a = e.attr AND f.value = e.value GROUP BY ALL
),
users AS (SELECT DISTINCT split, uid FROM op_log)
SELECT u.split, u.uid, p.a AS center, p.b AS neighbor,
       CAST(coalesce(g.s, 0) AS BIGINT) AS fan_sum, CAST(coalesce(g.m, -1) AS BIGINT) AS fan_max,
       CAST(coalesce(g.mn, -1) AS DOUBLE) AS fan_mean
FROM users u CROSS JOIN pairs p
LEFT JOIN agg g ON g.split = u.split AND g.uid = u.uid AND g.a = p.a AND g.b = p.b
