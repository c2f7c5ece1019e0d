-- Rows per non-null value of the main categorical operation columns.
SELECT attr, value, CAST(count(*) AS BIGINT) AS n
FROM (UNPIVOT (SELECT mode, device1, device2, version, wifi, ip1_sub FROM op_log)
      ON mode, device1, device2, version, wifi, ip1_sub INTO NAME attr VALUE value)
GROUP BY attr, value
