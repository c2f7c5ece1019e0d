-- Per spine user: operations minus payments and (ops + 0.1) / (txs + 0.1); 0 and 0 when absent from either log.
WITH spine AS (SELECT uid FROM user_tags UNION SELECT uid FROM score_requests),
o AS (SELECT uid, count(*) AS n FROM op_log GROUP BY uid),
t AS (SELECT uid, count(*) AS n FROM tx_log GROUP BY uid)
SELECT s.uid,
  CASE WHEN o.n IS NULL OR t.n IS NULL THEN 0.0 ELSE CAST(o.n AS DOUBLE) - CAST(t.n AS DOUBLE) END AS ops_minus_txs,
  CASE WHEN o.n IS NULL OR t.n IS NULL THEN 0.0 ELSE (CAST(o.n AS DOUBLE) + 0.1::DOUBLE) / (CAST(t.n AS DOUBLE) + 0.1::DOUBLE) END AS ops_to_txs
FROM spine s LEFT JOIN o USING (uid) LEFT JOIN t USING (uid)
