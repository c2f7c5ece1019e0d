-- Per split, ordered identifier pair (a, b) and non-null a value: distinct non-null b values on its rows.
-- Pairs: base x base where a's name is not inside b's name, and base <-> device code both ways.
WITH cols(name, grp) AS (VALUES ('device1','B'),('device2','B'),('mac1','B'),('mac2','B'),('ip1','B'),('wifi','B'),
        ('geo_code','B'),('ip1_sub','B'),('device_code1','C'),('device_code2','C'),('device_code3','C')),
pairs AS (SELECT x.name AS a, y.name AS b FROM cols x, cols y
          WHERE (x.grp = 'B' AND y.grp = 'B' AND strpos(y.name, x.name) = 0) OR x.grp <> y.grp),
r AS (SELECT row_number() OVER () AS rid, * FROM op_log),
long AS (SELECT rid, split, uid, attr, value FROM (UNPIVOT (SELECT rid, split, uid, device1, device2, mac1, mac2, ip1,
             wifi, geo_code, ip1_sub, device_code1, device_code2, device_code3 FROM r)
         ON device1, device2, mac1, mac2, ip1, wifi, geo_code, ip1_sub, device_code1, device_code2, device_code3
         INTO NAME attr VALUE value))
SELECT la.split, p.a AS center, p.b AS neighbor, la.value,
       CAST(count(DISTINCT lb.value) AS BIGINT) AS fanout
FROM long la JOIN pairs p ON la.attr = p.a
LEFT JOIN long lb ON lb.rid = la.rid AND lb.attr = p.b
GROUP BY ALL
