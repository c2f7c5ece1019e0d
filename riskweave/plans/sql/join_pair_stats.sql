-- Every operation with the distinct users of its split sharing its mac1 and ip1 together.
WITH s AS (SELECT split, mac1, ip1, count(DISTINCT uid) AS u FROM op_log
           WHERE mac1 IS NOT NULL AND ip1 IS NOT NULL GROUP BY ALL)
SELECT o.uid, o.split, o.mac1, o.ip1, CAST(s.u AS BIGINT) AS pair_users
FROM op_log o LEFT JOIN s ON s.split = o.split AND s.mac1 = o.mac1 AND s.ip1 = o.ip1
