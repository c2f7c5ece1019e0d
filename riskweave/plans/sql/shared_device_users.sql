-- Device1 sharing roll-ups for train users (train split) and users to score (test split).
WITH deg AS (
  SELECT split, device1, count(DISTINCT uid) AS n_users FROM op_log WHERE device1 IS NOT NULL GROUP BY ALL
), edges AS (SELECT DISTINCT split, uid, device1 FROM op_log WHERE device1 IS NOT NULL),
agg AS (
  SELECT e.split, e.uid, sum(n_users) AS s, max(n_users) AS m, avg(n_users) AS a
  FROM edges e JOIN deg USING (split, device1) GROUP BY ALL
), present AS (SELECT DISTINCT split, uid FROM op_log),
spine AS (
  SELECT DISTINCT * FROM (SELECT uid, 'train' AS split FROM user_tags UNION ALL SELECT uid, 'test' FROM score_requests)
)
SELECT s.split, s.uid,
  CAST(CASE WHEN p.uid IS NULL THEN -1 ELSE coalesce(a.s, 0) END AS BIGINT) AS users_sum,
  CAST(CASE WHEN p.uid IS NULL THEN -1 ELSE coalesce(a.m, -1) END AS BIGINT) AS users_max,
  CAST(CASE WHEN p.uid IS NULL THEN -1 ELSE coalesce(a.a, -1) END AS DOUBLE) AS users_mean
FROM spine s LEFT JOIN present p USING (split, uid) LEFT JOIN agg a USING (split, uid)
