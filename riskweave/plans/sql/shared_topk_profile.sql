-- Per user, shared top-K bucket counts, bucket statistics and THE_OTHER share for version, wifi and ip1_sub.
WITH long AS (SELECT split, attr, value FROM (UNPIVOT (SELECT split, version, wifi, ip1_sub FROM op_log)
        ON version, wifi, ip1_sub INTO NAME attr VALUE value)),
k(attr, k) AS (VALUES ('version', 15), ('wifi', 10), ('ip1_sub', 20)),
c AS (SELECT attr, value, count(*) FILTER (WHERE split = 'test') AS n_test,
             count(*) FILTER (WHERE split = 'train') AS n_train, count(*) AS n_all FROM long GROUP BY ALL),
shared AS (SELECT attr, value, n_test, row_number() OVER (PARTITION BY attr ORDER BY n_test DESC, value) AS rank
           FROM c WHERE n_test > 0 AND n_train > 0),
fallback AS (SELECT attr, value, n_test, row_number() OVER (PARTITION BY attr ORDER BY n_all DESC, value) AS rank
             FROM c WHERE attr NOT IN (SELECT attr FROM shared)),
vocab AS (SELECT v.* FROM (SELECT * FROM shared UNION ALL SELECT * FROM fallback) v JOIN k USING (attr) WHERE v.rank <= k.k),
rows AS (SELECT uid, attr, value FROM (SELECT uid, version, wifi, ip1_sub FROM op_log)
         UNPIVOT INCLUDE NULLS (value FOR attr IN (version, wifi, ip1_sub))),
b AS (SELECT r.uid, r.attr, CASE WHEN v.value IS NOT NULL THEN r.value ELSE 'THE_OTHER' END AS bucket
      FROM rows r LEFT JOIN vocab v ON v.attr = r.attr AND v.value = r.value),
enc AS (SELECT uid, attr, bucket, count(*) AS n FROM b GROUP BY ALL)
SELECT uid, attr, bucket, CAST(n AS BIGINT) AS n,
  avg(n) OVER w AS mean_n, CAST(max(n) OVER w AS DOUBLE) AS max_n, CAST(min(n) OVER w AS DOUBLE) AS min_n,
  CAST(max(n) OVER w - min(n) OVER w AS DOUBLE) AS range_n,
  CAST(sum(CASE WHEN bucket = 'THE_OTHER' THEN n ELSE 0 END) OVER w AS DOUBLE) / CAST(sum(n) OVER w AS DOUBLE) AS other_ratio
FROM enc WINDOW w AS (PARTITION BY uid, attr)
