-- Per user, operations in each of the 35 most frequent device2 values and in THE_OTHER.
WITH vocab AS (SELECT device2 FROM op_log WHERE device2 IS NOT NULL GROUP BY device2 ORDER BY count(*) DESC, device2 LIMIT 35),
enc AS (SELECT uid, CASE WHEN device2 IN (SELECT device2 FROM vocab) THEN device2 ELSE 'THE_OTHER' END AS bucket, count(*) AS n
        FROM op_log GROUP BY ALL)
SELECT uid, bucket, CAST(n AS BIGINT) AS n FROM enc
