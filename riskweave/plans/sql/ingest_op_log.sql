-- Every operation row with missing-value markers as null and the event hour added.
SELECT uid,
       CASE WHEN split IN ('NA', 'null', 'nan') THEN NULL ELSE split END AS split,
       day,
       CASE WHEN time IN ('NA', 'null', 'nan') THEN NULL ELSE time END AS time,
       CASE WHEN mode IN ('NA', 'null', 'nan') THEN NULL ELSE mode END AS mode,
       success,
       os,
       CASE WHEN version IN ('NA', 'null', 'nan') THEN NULL ELSE version END AS version,
       CASE WHEN device1 IN ('NA', 'null', 'nan') THEN NULL ELSE device1 END AS device1,
       CASE WHEN device2 IN ('NA', 'null', 'nan') THEN NULL ELSE device2 END AS device2,
       CASE WHEN device_code1 IN ('NA', 'null', 'nan') THEN NULL ELSE device_code1 END AS device_code1,
       CASE WHEN device_code2 IN ('NA', 'null', 'nan') THEN NULL ELSE device_code2 END AS device_code2,
       CASE WHEN device_code3 IN ('NA', 'null', 'nan') THEN NULL ELSE device_code3 END AS device_code3,
       CASE WHEN mac1 IN ('NA', 'null', 'nan') THEN NULL ELSE mac1 END AS mac1,
       CASE WHEN mac2 IN ('NA', 'null', 'nan') THEN NULL ELSE mac2 END AS mac2,
       CASE WHEN wifi IN ('NA', 'null', 'nan') THEN NULL ELSE wifi END AS wifi,
       CASE WHEN ip1 IN ('NA', 'null', 'nan') THEN NULL ELSE ip1 END AS ip1,
       CASE WHEN ip2 IN ('NA', 'null', 'nan') THEN NULL ELSE ip2 END AS ip2,
       CASE WHEN ip1_sub IN ('NA', 'null', 'nan') THEN NULL ELSE ip1_sub END AS ip1_sub,
       CASE WHEN ip2_sub IN ('NA', 'null', 'nan') THEN NULL ELSE ip2_sub END AS ip2_sub,
       CASE WHEN geo_code IN ('NA', 'null', 'nan') THEN NULL ELSE geo_code END AS geo_code,
       CAST(recv_ts AS TIMESTAMP) AS recv_ts,
       CASE WHEN regexp_matches(time, '^([01][0-9]|2[0-3]):') THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour
FROM op_log
