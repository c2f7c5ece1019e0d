-- Per user, mean, max, min and range of the user's non-empty device2 bucket counts.
WITH vocab AS (SELECT device2 FROM op_log WHERE device2 IS NOT NULL GROUP BY device2 ORDER BY count(*) DESC, device2 LIMIT 35),
enc AS (SELECT uid, CASE WHEN device2 IN (SELECT device2 FROM vocab) THEN device2 ELSE 'THE_OTHER' END AS bucket, count(*) AS n
        FROM op_log GROUP BY ALL)
SELECT uid, avg(n) AS mean_n, CAST(max(n) AS DOUBLE) AS max_n, CAST(min(n) AS DOUBLE) AS min_n,
       CAST(max(n) - min(n) AS DOUBLE) AS range_n
FROM enc GROUP BY uid
