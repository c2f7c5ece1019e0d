-- Statistics of each user's per-category operation counts, over the categories the user has.
WITH e AS (SELECT uid, success, os, h AS hour, CASE WHEN h IS NULL THEN NULL WHEN h = 23 OR h <= 6 THEN 0 WHEN h <= 11 THEN 1 WHEN h <= 13 THEN 3 WHEN h <= 17 THEN 4 ELSE 5 END AS day_part FROM (SELECT *, CASE WHEN regexp_matches(time, '^([01][0-9]|2[0-3]):') THEN CAST(substr(time, 1, 2) AS INTEGER) END AS h FROM op_log)),
c AS (SELECT uid, attr, value, CAST(count(*) AS DOUBLE) AS n
      FROM (UNPIVOT (SELECT uid, CAST(success AS VARCHAR) AS success, CAST(os AS VARCHAR) AS os,
                            CAST(hour AS VARCHAR) AS hour, CAST(day_part AS VARCHAR) AS day_part FROM e)
            ON success, os, hour, day_part INTO NAME attr VALUE value)
      GROUP BY ALL)
SELECT uid, attr, avg(n) AS mean_n, stddev_samp(n) AS std_n, max(n) AS max_n, min(n) AS min_n,
       CAST(median(n) AS DOUBLE) AS median_n, max(n) - min(n) AS range_n
FROM c GROUP BY uid, attr
