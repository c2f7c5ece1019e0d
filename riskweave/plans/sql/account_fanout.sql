-- Per split, ordered pair of different account columns and non-null a value: distinct non-null b values.
WITH cols(name) AS (VALUES ('merchant'),('acc_id1'),('acc_id2'),('acc_id3')),
pairs AS (SELECT x.name AS a, y.name AS b FROM cols x, cols y WHERE x.name <> y.name),
r AS (SELECT row_number() OVER () AS rid, * FROM tx_log),
long AS (SELECT rid, split, uid, attr, value FROM (UNPIVOT (SELECT rid, split, uid, merchant, acc_id1, acc_id2, acc_id3 FROM r)
         ON merchant, acc_id1, acc_id2, acc_id3 INTO NAME attr VALUE value))
SELECT la.split, p.a AS center, p.b AS neighbor, la.value,
       CAST(count(DISTINCT lb.value) AS BIGINT) AS fanout
FROM long la JOIN pairs p ON la.attr = p.a
LEFT JOIN long lb ON lb.rid = la.rid AND lb.attr = p.b
GROUP BY ALL
