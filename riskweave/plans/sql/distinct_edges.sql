-- Each distinct (split, user, identifier column, non-null value) once.
SELECT DISTINCT split, uid, attr, value
FROM (UNPIVOT (SELECT split, uid, device1, device2, mac1, mac2, ip1, wifi, geo_code, ip1_sub,
                      device_code1, device_code2, device_code3 FROM op_log)
      ON device1, device2, mac1, mac2, ip1, wifi, geo_code, ip1_sub, device_code1, device_code2, device_code3
      INTO NAME attr VALUE value)
