-- Per split, user and ordered account pair: fan-out roll-up and pair-user sum over the user's distinct values.
WITH cols(name) AS (VALUES ('merchant'),('acc_id1'),('acc_id2'),('acc_id3')),
pairs AS (SELECT x.name AS a, y.name AS b FROM cols x, cols y WHERE x.name <> y.name),
r AS (SELECT row_number() OVER () AS rid, * FROM tx_log),
long AS (SELECT rid, split, uid, attr, value FROM (UNPIVOT (SELECT rid, split, uid, merchant, acc_id1, acc_id2, acc_id3 FROM r)
         ON merchant, acc_id1, acc_id2, acc_id3 INTO NAME attr VALUE value)),
fan AS (
  SELECT la.split, p.a, p.b, la.value, count(DISTINCT lb.value) AS f
  FROM long la JOIN pairs p ON la.attr = p.a LEFT JOIN long lb ON lb.rid = la.rid AND lb.attr = p.b
  GROUP BY ALL
),
edges AS (SELECT DISTINCT split, uid, attr, value FROM long),
fagg AS (
  SELECT e.split, e.uid, f.a, f.b, sum(f.f) AS s, max(f.f) AS m, avg(f.f) AS mn
  FROM edges e JOIN fan f ON f.split = e.split AND f.a = e.attr AND f.value = e.value GROUP BY ALL
),
combos AS (
  SELECT DISTINCT la.split, la.uid, p.a, p.b, la.value AS va, lb.value AS vb
  FROM long la JOIN pairs p ON la.attr = p.a JOIN long lb ON lb.rid = la.rid AND lb.attr = p.b
),
pu AS (SELECT split, a, b, va, vb, count(DISTINCT uid) AS n FROM combos GROUP BY ALL),
pagg AS (SELECT c.split, c.uid, c.a, c.b, sum(pu.n) AS s FROM combos c JOIN pu USING (split, a, b, va, vb) GROUP BY ALL),
users AS (SELECT DISTINCT split, uid FROM tx_log)
SELECT u.split, u.uid, p.a AS center, p.b AS neighbor,
       CAST(coalesce(f.s, 0) AS BIGINT) AS fan_sum, CAST(coalesce(f.m, -1) AS BIGINT) AS fan_max,
       CAST(coalesce(f.mn, -1) AS DOUBLE) AS fan_mean, CAST(coalesce(g.s, 0) AS BIGINT) AS pair_users_sum
FROM users u CROSS JOIN pairs p
LEFT JOIN fagg f ON f.split = u.split AND f.uid = u.uid AND f.a = p.a AND f.b = p.b
LEFT JOIN pagg g ON g.split = u.split AND g.uid = u.uid AND g.a = p.a AND g.b = p.b
