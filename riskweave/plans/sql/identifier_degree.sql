-- Events and distinct users per split, identifier column and non-null value.
SELECT split, attr, value, CAST(count(*) AS BIGINT) AS n_events, CAST(count(DISTINCT uid) AS BIGINT) AS n_users
FROM (UNPIVOT (SELECT split, uid, device1, device2, mac1, mac2, ip1, wifi, geo_code, ip1_sub,
                      device_code1, device_code2, device_code3 FROM op_log)
      ON device1, device2, mac1, mac2, ip1, wifi, geo_code, ip1_sub, device_code1, device_code2, device_code3
      INTO NAME attr VALUE value)
GROUP BY split, attr, value
