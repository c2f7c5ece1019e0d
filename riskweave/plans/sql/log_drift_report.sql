-- Per log column: shares of missing values, of unseen test values, and distance of the two splits' values.
WITH long AS (
  SELECT 'op_log' AS log, split, attr, value
  FROM (SELECT split, COLUMNS(* EXCLUDE (split, uid, day, time, recv_ts))::VARCHAR FROM op_log)
  UNPIVOT INCLUDE NULLS (value FOR attr IN (COLUMNS(* EXCLUDE (split))))
  UNION ALL
  SELECT 'tx_log' AS log, split, attr, value
  FROM (SELECT split, COLUMNS(* EXCLUDE (split, uid, day, time, recv_ts))::VARCHAR FROM tx_log)
  UNPIVOT INCLUDE NULLS (value FOR attr IN (COLUMNS(* EXCLUDE (split))))
),
totals AS (SELECT log, attr, count(*) FILTER (split = 'train') AS r1, count(*) FILTER (split = 'test') AS r2,
                  count(value) FILTER (split = 'train') AS n1, count(value) FILTER (split = 'test') AS n2 FROM long GROUP BY ALL),
counts AS (SELECT log, attr, value, count(*) FILTER (split = 'train') AS c1, count(*) FILTER (split = 'test') AS c2
           FROM long WHERE value IS NOT NULL GROUP BY ALL),
moved AS (SELECT log, attr, sum(c2) FILTER (c1 = 0) AS unseen, sum(abs(c1 / nullif(n1, 0) - c2 / nullif(n2, 0))) / 2 AS distance
          FROM counts JOIN totals USING (log, attr) GROUP BY ALL)
SELECT log, attr, (r1 - n1) / nullif(r1, 0) AS null_train, (r2 - n2) / nullif(r2, 0) AS null_test,
       CAST(coalesce(unseen, 0) / nullif(n2, 0) AS DOUBLE) AS unseen_share, distance
FROM totals LEFT JOIN moved USING (log, attr)
