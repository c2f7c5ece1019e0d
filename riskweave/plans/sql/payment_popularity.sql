-- Per user and identifier column: mode and statistics of value popularity over the user's payments.
WITH long AS (SELECT split, uid, attr, value FROM (UNPIVOT (SELECT split, uid,
    acc_id1, acc_id2, acc_id3, device_code1, device_code2, device_code3, device1, device2, mac1, ip1, ip1_sub FROM tx_log)
  ON acc_id1, acc_id2, acc_id3, device_code1, device_code2, device_code3, device1, device2, mac1, ip1, ip1_sub INTO NAME attr VALUE value)),
pop AS (SELECT split, attr, value, count(DISTINCT uid) AS p FROM long GROUP BY ALL),
marked AS (SELECT uid, attr, p FROM long JOIN pop USING (split, attr, value)),
modes AS (SELECT uid, attr, arg_min(p, struct_pack(n := -n, p := p)) AS m
          FROM (SELECT uid, attr, p, count(*) AS n FROM marked GROUP BY ALL) GROUP BY ALL),
stats AS (SELECT uid, attr, max(p) AS mx, avg(p) AS mn, stddev_samp(p) AS sd, median(p) AS md FROM marked GROUP BY ALL),
grid AS (SELECT DISTINCT uid, unnest(['acc_id1', 'acc_id2', 'acc_id3', 'device_code1', 'device_code2', 'device_code3', 'device1', 'device2', 'mac1', 'ip1', 'ip1_sub']) AS attr FROM tx_log)
SELECT uid, attr, CAST(m AS BIGINT) AS pop_mode, CAST(mx AS BIGINT) AS pop_max, mn AS pop_mean, sd AS pop_std,
       CAST(md AS DOUBLE) AS pop_median
FROM grid LEFT JOIN modes USING (uid, attr) LEFT JOIN stats USING (uid, attr)
