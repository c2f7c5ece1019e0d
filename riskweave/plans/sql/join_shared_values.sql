-- wifi values of test rows that also occur in train rows, with their test row counts.
SELECT wifi AS value, CAST(count(*) AS BIGINT) AS n_test FROM op_log
WHERE split = 'test' AND wifi IS NOT NULL AND wifi IN (SELECT wifi FROM op_log WHERE split = 'train' AND wifi IS NOT NULL)
GROUP BY wifi
