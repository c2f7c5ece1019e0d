-- Payment flags for the operation log's most frequent mac1 value and for the placeholder balance 100.
WITH mac AS (SELECT mac1 AS v FROM op_log WHERE mac1 IS NOT NULL GROUP BY mac1 ORDER BY count(*) DESC, mac1 LIMIT 1)
SELECT uid, split,
  CAST(coalesce(mac1 = (SELECT v FROM mac), false) AS INTEGER) AS mac1_flag,
  CAST(coalesce(bal = 100, false) AS INTEGER) AS bal_flag
FROM tx_log
