WITH values_of AS (
    SELECT DISTINCT uid, attr, value FROM (
        UNPIVOT (SELECT uid, device1, device2, device_code1, device_code2, device_code3, mac1, mac2, ip1, ip1_sub, wifi, geo_code FROM op_log) ON device1, device2, device_code1, device_code2, device_code3, mac1, mac2, ip1, ip1_sub, wifi, geo_code INTO NAME attr VALUE value
        UNION ALL
        UNPIVOT (SELECT uid, device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub, geo_code, merchant, acc_id1, acc_id2, acc_id3 FROM tx_log) ON device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub, geo_code, merchant, acc_id1, acc_id2, acc_id3 INTO NAME attr VALUE value)
)
SELECT a.uid, a.attr, a.value, count(*) AS other_users, count(*) FILTER (t.tag = 1) AS other_risky, count(*) FILTER (t.tag = 0) AS other_normal
FROM values_of a JOIN values_of b ON a.attr = b.attr AND a.value = b.value AND a.uid <> b.uid
LEFT JOIN user_tags t ON t.uid = b.uid
WHERE a.uid IN (SELECT uid FROM score_requests)
GROUP BY a.uid, a.attr, a.value
HAVING count(*) FILTER (t.tag = 1) > 0
