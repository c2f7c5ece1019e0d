-- The 20 values per split and identifier column with the most users (then events, then value).
WITH d AS (
  SELECT split, attr, value, count(DISTINCT uid) AS n_users, count(*) AS n_events
  FROM (UNPIVOT (SELECT split, uid, device1, device2, mac1, mac2, ip1, wifi, geo_code, ip1_sub,
                        device_code1, device_code2, device_code3 FROM op_log)
        ON device1, device2, mac1, mac2, ip1, wifi, geo_code, ip1_sub, device_code1, device_code2, device_code3
        INTO NAME attr VALUE value)
  GROUP BY ALL
)
SELECT split, attr, value, CAST(n_users AS BIGINT) AS n_users, CAST(n_events AS BIGINT) AS n_events, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY split, attr ORDER BY n_users DESC, n_events DESC, value) AS rank FROM d)
WHERE rank <= 20
