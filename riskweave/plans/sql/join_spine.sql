-- Every spine user with operation and payment counts, 0 when none.
WITH spine AS (SELECT uid, bool_or(l) AS labelled FROM (SELECT uid, true AS l FROM user_tags
               UNION ALL SELECT uid, false FROM score_requests) GROUP BY uid),
o AS (SELECT uid, count(*) AS n FROM op_log GROUP BY uid),
t AS (SELECT uid, count(*) AS n FROM tx_log GROUP BY uid)
SELECT s.uid, s.labelled, CAST(coalesce(o.n, 0) AS BIGINT) AS n_ops, CAST(coalesce(t.n, 0) AS BIGINT) AS n_txs
FROM spine s LEFT JOIN o USING (uid) LEFT JOIN t USING (uid)
