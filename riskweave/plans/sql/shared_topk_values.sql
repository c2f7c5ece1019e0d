-- Per column, values in both splits ranked by test rows (ties by value) cut to K; else the K most frequent overall.
WITH long AS (SELECT split, attr, value FROM (UNPIVOT (SELECT split, version, wifi, ip1_sub FROM op_log)
        ON version, wifi, ip1_sub INTO NAME attr VALUE value)),
k(attr, k) AS (VALUES ('version', 15), ('wifi', 10), ('ip1_sub', 20)),
c AS (SELECT attr, value, count(*) FILTER (WHERE split = 'test') AS n_test,
             count(*) FILTER (WHERE split = 'train') AS n_train, count(*) AS n_all FROM long GROUP BY ALL),
shared AS (SELECT attr, value, n_test, row_number() OVER (PARTITION BY attr ORDER BY n_test DESC, value) AS rank
           FROM c WHERE n_test > 0 AND n_train > 0),
fallback AS (SELECT attr, value, n_test, row_number() OVER (PARTITION BY attr ORDER BY n_all DESC, value) AS rank
             FROM c WHERE attr NOT IN (SELECT attr FROM shared)),
vocab AS (SELECT v.* FROM (SELECT * FROM shared UNION ALL SELECT * FROM fallback) v JOIN k USING (attr) WHERE v.rank <= k.k)
SELECT attr, value, CAST(n_test AS BIGINT) AS n_test, CAST(rank AS INTEGER) AS rank FROM vocab
