-- device2 when among the 35 most frequent values (ties by value), else THE_OTHER.
WITH v AS (SELECT device2 FROM op_log WHERE device2 IS NOT NULL GROUP BY device2 ORDER BY count(*) DESC, device2 LIMIT 35)
SELECT uid, split, day, device2,
  CASE WHEN device2 IN (SELECT device2 FROM v) THEN device2 ELSE 'THE_OTHER' END AS bucket
FROM op_log
