-- Per user, top-K bucket counts, statistics and THE_OTHER share for the payment amount, merchant, device and funding columns.
WITH k(attr, k) AS (VALUES ('trans_amt', 25), ('merchant', 10), ('device1', 20), ('device2', 35), ('brand', 25), ('amt_src2', 25)),
e AS (SELECT uid, CAST(trans_amt AS VARCHAR) AS trans_amt, merchant, device1, device2, split_part(device2, ' ', 1) AS brand, amt_src2 FROM tx_log),
rows AS (SELECT uid, attr, value FROM e UNPIVOT INCLUDE NULLS (value FOR attr IN (trans_amt, merchant, device1, device2, brand, amt_src2))),
c AS (SELECT attr, value, count(*) AS n FROM rows WHERE value IS NOT NULL GROUP BY ALL),
vocab AS (SELECT c.attr, c.value FROM (SELECT *, row_number() OVER (PARTITION BY attr ORDER BY n DESC, value) AS rank FROM c) c
          JOIN k USING (attr) WHERE rank <= k.k),
b AS (SELECT r.uid, r.attr, CASE WHEN v.value IS NOT NULL THEN r.value ELSE 'THE_OTHER' END AS bucket
      FROM rows r LEFT JOIN vocab v ON v.attr = r.attr AND v.value = r.value),
enc AS (SELECT uid, attr, bucket, count(*) AS n FROM b GROUP BY ALL)
SELECT uid, attr, bucket, CAST(n AS BIGINT) AS n,
  avg(n) OVER w AS mean_n, CAST(max(n) OVER w AS DOUBLE) AS max_n, CAST(min(n) OVER w AS DOUBLE) AS min_n,
  CAST(max(n) OVER w - min(n) OVER w AS DOUBLE) AS range_n,
  CAST(sum(CASE WHEN bucket = 'THE_OTHER' THEN n ELSE 0 END) OVER w AS DOUBLE) / CAST(sum(n) OVER w AS DOUBLE) AS other_ratio
FROM enc WINDOW w AS (PARTITION BY uid, attr)
