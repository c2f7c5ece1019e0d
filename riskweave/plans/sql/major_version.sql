-- Text of version before its first dot; '-1' when missing.
SELECT uid, split, day, version, coalesce(split_part(version, '.', 1), '-1') AS major_version FROM op_log
