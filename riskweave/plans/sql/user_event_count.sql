-- Operation rows per user over both splits.
SELECT uid, CAST(count(*) AS BIGINT) AS n_ops FROM op_log GROUP BY uid
