-- Long user-by-category payment counts for the payment category columns, hour and day part.
WITH e AS (SELECT *, CASE WHEN h IS NULL THEN NULL WHEN h = 23 OR h <= 6 THEN 0 WHEN h <= 11 THEN 1 WHEN h <= 13 THEN 3 WHEN h <= 17 THEN 4 ELSE 5 END AS day_part FROM (SELECT *, CASE WHEN regexp_matches(time, '^([01][0-9]|2[0-3]):') THEN CAST(substr(time, 1, 2) AS INTEGER) END AS h FROM tx_log))
SELECT uid, attr, value, CAST(count(*) AS BIGINT) AS n
FROM (UNPIVOT (SELECT uid, CAST(channel AS VARCHAR) AS channel, trans_type1, CAST(trans_type2 AS VARCHAR) AS trans_type2,
                      CAST(market_type AS VARCHAR) AS market_type, amt_src1, CAST(h AS VARCHAR) AS hour,
                      CAST(day_part AS VARCHAR) AS day_part FROM e)
      ON channel, trans_type1, trans_type2, market_type, amt_src1, hour, day_part INTO NAME attr VALUE value)
GROUP BY ALL
