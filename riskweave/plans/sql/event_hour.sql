-- Hour of every operation from a leading 'HH:' (00-23), else null.
SELECT uid, split, day, time, CASE WHEN regexp_matches(time, '^([01][0-9]|2[0-3]):') THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour FROM op_log
