-- Per user, the share of operations outside the 35 most frequent device2 values, and one minus it.
WITH vocab AS (SELECT device2 FROM op_log WHERE device2 IS NOT NULL GROUP BY device2 ORDER BY count(*) DESC, device2 LIMIT 35),
enc AS (SELECT uid, CASE WHEN device2 IN (SELECT device2 FROM vocab) THEN device2 ELSE 'THE_OTHER' END AS bucket, count(*) AS n
        FROM op_log GROUP BY ALL)
SELECT uid, o AS other_ratio, 1.0 - o AS known_ratio FROM (
  SELECT uid, CAST(sum(CASE WHEN bucket = 'THE_OTHER' THEN n ELSE 0 END) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS o
  FROM enc GROUP BY uid)
