-- Per split, user and column: sums, max and mean of the degrees of the distinct values on the user's payments.
WITH long AS (SELECT split, uid, attr, value FROM (UNPIVOT (SELECT split, uid,
    device1, device2, device_code1, device_code2, device_code3, mac1, ip1, geo_code, ip1_sub, merchant, acc_id1, acc_id2, acc_id3 FROM tx_log)
  ON device1, device2, device_code1, device_code2, device_code3, mac1, ip1, geo_code, ip1_sub, merchant, acc_id1, acc_id2, acc_id3 INTO NAME attr VALUE value)),
deg AS (SELECT split, attr, value, count(*) AS n_events, count(DISTINCT uid) AS n_users FROM long GROUP BY ALL),
agg AS (SELECT split, uid, attr, sum(n_events) AS ev, sum(n_users) AS us, max(n_users) AS mx, avg(n_users) AS mn
        FROM (SELECT DISTINCT split, uid, attr, value FROM long) JOIN deg USING (split, attr, value) GROUP BY ALL),
grid AS (SELECT DISTINCT split, uid, unnest(['device1', 'device2', 'device_code1', 'device_code2', 'device_code3', 'mac1', 'ip1', 'geo_code', 'ip1_sub', 'merchant', 'acc_id1', 'acc_id2', 'acc_id3']) AS attr FROM tx_log)
SELECT split, uid, attr, CAST(coalesce(ev, 0) AS BIGINT) AS events_sum, CAST(coalesce(us, 0) AS BIGINT) AS users_sum,
       CAST(coalesce(mx, -1) AS BIGINT) AS users_max, CAST(coalesce(mn, -1) AS DOUBLE) AS users_mean
FROM grid LEFT JOIN agg USING (split, uid, attr)
