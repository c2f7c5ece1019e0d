-- Per split and user, distinct non-null values of each raw operation column.
SELECT split, uid,
  CAST(count(DISTINCT day) AS BIGINT) AS nd_day, CAST(count(DISTINCT time) AS BIGINT) AS nd_time,
  CAST(count(DISTINCT mode) AS BIGINT) AS nd_mode, CAST(count(DISTINCT success) AS BIGINT) AS nd_success,
  CAST(count(DISTINCT os) AS BIGINT) AS nd_os, CAST(count(DISTINCT version) AS BIGINT) AS nd_version,
  CAST(count(DISTINCT device1) AS BIGINT) AS nd_device1, CAST(count(DISTINCT device2) AS BIGINT) AS nd_device2,
  CAST(count(DISTINCT mac1) AS BIGINT) AS nd_mac1, CAST(count(DISTINCT mac2) AS BIGINT) AS nd_mac2,
  CAST(count(DISTINCT ip1) AS BIGINT) AS nd_ip1, CAST(count(DISTINCT wifi) AS BIGINT) AS nd_wifi,
  CAST(count(DISTINCT geo_code) AS BIGINT) AS nd_geo_code, CAST(count(DISTINCT ip1_sub) AS BIGINT) AS nd_ip1_sub,
  CAST(count(DISTINCT device_code1) AS BIGINT) AS nd_device_code1,
  CAST(count(DISTINCT device_code2) AS BIGINT) AS nd_device_code2,
  CAST(count(DISTINCT device_code3) AS BIGINT) AS nd_device_code3
FROM op_log GROUP BY split, uid
