-- Per-user blocks of both logs aligned on the user, keeping users of either log.
WITH o AS (SELECT uid, count(*) AS n_ops, count(DISTINCT device1) AS nd_device1 FROM op_log GROUP BY uid),
t AS (SELECT uid, count(*) AS n_txs, count(DISTINCT merchant) AS nd_merchant FROM tx_log GROUP BY uid)
SELECT coalesce(o.uid, t.uid) AS uid, CAST(n_ops AS BIGINT) AS n_ops, CAST(nd_device1 AS BIGINT) AS nd_device1,
       CAST(n_txs AS BIGINT) AS n_txs, CAST(nd_merchant AS BIGINT) AS nd_merchant
FROM o FULL JOIN t ON o.uid = t.uid
