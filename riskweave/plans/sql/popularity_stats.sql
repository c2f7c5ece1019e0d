-- Per user and identifier column: max, mean, sample std and median of value popularity over the user's operations.
WITH long AS (SELECT split, uid, attr, value FROM (UNPIVOT (SELECT split, uid, version, device1, device2, device_code1,
             device_code2, device_code3, mac1, ip1, wifi, ip1_sub FROM op_log)
         ON version, device1, device2, device_code1, device_code2, device_code3, mac1, ip1, wifi, ip1_sub
         INTO NAME attr VALUE value)),
pop AS (SELECT split, attr, value, count(DISTINCT uid) AS p FROM long GROUP BY ALL),
rows AS (SELECT l.uid, l.attr, CAST(pop.p AS DOUBLE) AS p FROM long l JOIN pop USING (split, attr, value)),
stats AS (SELECT uid, attr, max(p) AS pop_max, avg(p) AS pop_mean, stddev_samp(p) AS pop_std, median(p) AS pop_median
          FROM rows GROUP BY ALL),
grid AS (SELECT DISTINCT uid, a.attr FROM op_log, (SELECT unnest(['version', 'device1', 'device2', 'device_code1',
          'device_code2', 'device_code3', 'mac1', 'ip1', 'wifi', 'ip1_sub']) AS attr) a)
SELECT g.uid, g.attr, CAST(pop_max AS DOUBLE) AS pop_max, CAST(pop_mean AS DOUBLE) AS pop_mean,
       CAST(pop_std AS DOUBLE) AS pop_std, CAST(pop_median AS DOUBLE) AS pop_median
FROM grid g LEFT JOIN stats s USING (uid, attr)
