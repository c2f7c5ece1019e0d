-- Flags for the most frequent mac1 value (tested on mac1 and mac2) and the most frequent device_code3 value.
WITH mac AS (SELECT mac1 AS v FROM op_log WHERE mac1 IS NOT NULL GROUP BY mac1 ORDER BY count(*) DESC, mac1 LIMIT 1),
code AS (SELECT device_code3 AS v FROM op_log WHERE device_code3 IS NOT NULL GROUP BY device_code3
         ORDER BY count(*) DESC, device_code3 LIMIT 1)
SELECT uid, split, day,
  CAST(coalesce(mac1 = (SELECT v FROM mac), false) AS INTEGER) AS mac1_flag,
  CAST(coalesce(mac2 = (SELECT v FROM mac), false) AS INTEGER) AS mac2_flag,
  CAST(coalesce(device_code3 = (SELECT v FROM code), false) AS INTEGER) AS device_code3_flag
FROM op_log
