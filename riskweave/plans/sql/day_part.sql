-- Part of day of every operation: 23 and 0-6 -> 0, 7-11 -> 1, 12-13 -> 3, 14-17 -> 4, 18-22 -> 5.
SELECT uid, split, day, h AS hour, CAST(CASE WHEN h IS NULL THEN NULL WHEN h = 23 OR h <= 6 THEN 0 WHEN h <= 11 THEN 1 WHEN h <= 13 THEN 3 WHEN h <= 17 THEN 4 ELSE 5 END AS INTEGER) AS day_part
FROM (SELECT *, CASE WHEN regexp_matches(time, '^([01][0-9]|2[0-3]):') THEN CAST(substr(time, 1, 2) AS INTEGER) END AS h FROM op_log)
