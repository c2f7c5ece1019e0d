-- Per split and user, rows with a value in each identifier column.
SELECT split, uid,
  CAST(count(device1) AS BIGINT) AS n_device1, CAST(count(device2) AS BIGINT) AS n_device2,
  CAST(count(mac1) AS BIGINT) AS n_mac1, CAST(count(mac2) AS BIGINT) AS n_mac2,
  CAST(count(ip1) AS BIGINT) AS n_ip1, CAST(count(wifi) AS BIGINT) AS n_wifi,
  CAST(count(geo_code) AS BIGINT) AS n_geo_code, CAST(count(ip1_sub) AS BIGINT) AS n_ip1_sub,
  CAST(count(device_code1) AS BIGINT) AS n_device_code1, CAST(count(device_code2) AS BIGINT) AS n_device_code2,
  CAST(count(device_code3) AS BIGINT) AS n_device_code3
FROM op_log GROUP BY split, uid
