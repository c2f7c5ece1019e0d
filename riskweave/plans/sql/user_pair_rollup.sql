-- Per split, user and ordered identifier pair: sum of pair users over the user's distinct non-null value combinations.
WITH cols(name, grp) AS (VALUES ('device1','B'),('device2','B'),('mac1','B'),('mac2','B'),('ip1','B'),('wifi','B'),
        ('geo_code','B'),('ip1_sub','B'),('device_code1','C'),('device_code2','C'),('device_code3','C')),
pairs AS (SELECT x.name AS a, y.name AS b FROM cols x, cols y
          WHERE (x.grp = 'B' AND y.grp = 'B' AND strpos(y.name, x.name) = 0) OR x.grp <> y.grp),
r AS (SELECT row_number() OVER () AS rid, * FROM op_log),
long AS (SELECT rid, split, uid, attr, value FROM (UNPIVOT (SELECT rid, split, uid, device1, device2, mac1, mac2, ip1,
             wifi, geo_code, ip1_sub, device_code1, device_code2, device_code3 FROM r)
         ON device1, device2, mac1, mac2, ip1, wifi, geo_code, ip1_sub, device_code1, device_code2, device_code3
         INTO NAME attr VALUE value)),
combos AS (
  SELECT DISTINCT la.split, la.uid, p.a, p.b, la.value AS va, lb.value AS vb
  FROM long la JOIN pairs p ON la.attr = p.a JOIN long lb ON lb.rid = la.rid AND lb.attr = p.b
),
pu AS (SELECT split, a, b, va, vb, count(DISTINCT uid) AS n FROM combos GROUP BY ALL),
agg AS (SELECT c.split, c.uid, c.a, c.b, sum(pu.n) AS s FROM combos c JOIN pu USING (split, a, b, va, vb) GROUP BY ALL),
users AS (SELECT DISTINCT split, uid FROM op_log)
SELECT u.split, u.uid, p.a AS center, p.b AS neighbor, CAST(coalesce(g.s, 0) AS BIGINT) AS pair_users_sum
FROM users u CROSS JOIN pairs p
LEFT JOIN agg g ON g.split = u.split AND g.uid = u.uid AND g.a = p.a AND g.b = p.b
