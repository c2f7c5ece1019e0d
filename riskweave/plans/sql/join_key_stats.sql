-- Every operation with the event and user counts of its device1 value in its split.
WITH s AS (SELECT split, device1, count(*) AS e, count(DISTINCT uid) AS u FROM op_log WHERE device1 IS NOT NULL GROUP BY ALL)
SELECT o.uid, o.split, o.device1, CAST(s.e AS BIGINT) AS dev_events, CAST(s.u AS BIGINT) AS dev_users
FROM op_log o LEFT JOIN s ON s.split = o.split AND s.device1 = o.device1
