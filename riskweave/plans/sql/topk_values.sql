-- The 35 most frequent non-null device2 values (ties by value) with their counts and ranks.
SELECT value, CAST(n AS BIGINT) AS n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT device2 AS value, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, device2) AS rank
  FROM op_log WHERE device2 IS NOT NULL GROUP BY device2)
WHERE rank <= 35
