-- Every payment row with missing-value markers as null and the event hour added.
SELECT uid,
       CASE WHEN split IN ('NA', 'null', 'nan') THEN NULL ELSE split END AS split,
       day,
       CASE WHEN time IN ('NA', 'null', 'nan') THEN NULL ELSE time END AS time,
       channel,
       CASE WHEN trans_type1 IN ('NA', 'null', 'nan') THEN NULL ELSE trans_type1 END AS trans_type1,
       trans_type2,
       market_type,
       CASE WHEN amt_src1 IN ('NA', 'null', 'nan') THEN NULL ELSE amt_src1 END AS amt_src1,
       CASE WHEN amt_src2 IN ('NA', 'null', 'nan') THEN NULL ELSE amt_src2 END AS amt_src2,
       trans_amt,
       bal,
       CASE WHEN merchant IN ('NA', 'null', 'nan') THEN NULL ELSE merchant END AS merchant,
       CASE WHEN acc_id1 IN ('NA', 'null', 'nan') THEN NULL ELSE acc_id1 END AS acc_id1,
       CASE WHEN acc_id2 IN ('NA', 'null', 'nan') THEN NULL ELSE acc_id2 END AS acc_id2,
       CASE WHEN acc_id3 IN ('NA', 'null', 'nan') THEN NULL ELSE acc_id3 END AS acc_id3,
       CASE WHEN code1 IN ('NA', 'null', 'nan') THEN NULL ELSE code1 END AS code1,
       CASE WHEN code2 IN ('NA', 'null', 'nan') THEN NULL ELSE code2 END AS code2,
       CASE WHEN market_code IN ('NA', 'null', 'nan') THEN NULL ELSE market_code END AS market_code,
       CASE WHEN device1 IN ('NA', 'null', 'nan') THEN NULL ELSE device1 END AS device1,
       CASE WHEN device2 IN ('NA', 'null', 'nan') THEN NULL ELSE device2 END AS device2,
       CASE WHEN device_code1 IN ('NA', 'null', 'nan') THEN NULL ELSE device_code1 END AS device_code1,
       CASE WHEN device_code2 IN ('NA', 'null', 'nan') THEN NULL ELSE device_code2 END AS device_code2,
       CASE WHEN device_code3 IN ('NA', 'null', 'nan') THEN NULL ELSE device_code3 END AS device_code3,
       CASE WHEN mac1 IN ('NA', 'null', 'nan') THEN NULL ELSE mac1 END AS mac1,
       CASE WHEN ip1 IN ('NA', 'null', 'nan') THEN NULL ELSE ip1 END AS ip1,
       CASE WHEN ip1_sub IN ('NA', 'null', 'nan') THEN NULL ELSE ip1_sub END AS ip1_sub,
       CASE WHEN geo_code IN ('NA', 'null', 'nan') THEN NULL ELSE geo_code END AS geo_code,
       CAST(recv_ts AS TIMESTAMP) AS recv_ts,
       CASE WHEN regexp_matches(time, '^([01][0-9]|2[0-3]):') THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour
FROM tx_log
