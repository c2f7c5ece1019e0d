WITH used AS (
    SELECT true AS payment, uid, split, day, time, device1, trans_amt FROM tx_log
    UNION ALL SELECT false, uid, split, day, time, device1, NULL FROM op_log
), timed AS (
    SELECT *, 86400 * day::BIGINT + 3600 * substr(time, 1, 2)::INT + 60 * substr(time, 4, 2)::INT + substr(time, 7, 2)::INT AS moment
    FROM used WHERE day IS NOT NULL AND device1 IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), firsts AS (
    SELECT uid, device1, min(moment) AS first_use FROM timed GROUP BY uid, device1
)
SELECT t.uid, t.split, t.day, t.time, t.device1, t.trans_amt, t.moment - f.first_use AS device_age,
    (SELECT count(*) FROM firsts o WHERE o.uid = t.uid AND o.first_use < f.first_use) AS older_devices
FROM timed t JOIN firsts f USING (uid, device1) WHERE t.payment
