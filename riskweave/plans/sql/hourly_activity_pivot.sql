-- Per user, operation rows in each hour of the day.
SELECT uid,
  CAST(count(*) FILTER (WHERE hour = 0) AS BIGINT) AS ops_h00,
  CAST(count(*) FILTER (WHERE hour = 1) AS BIGINT) AS ops_h01,
  CAST(count(*) FILTER (WHERE hour = 2) AS BIGINT) AS ops_h02,
  CAST(count(*) FILTER (WHERE hour = 3) AS BIGINT) AS ops_h03,
  CAST(count(*) FILTER (WHERE hour = 4) AS BIGINT) AS ops_h04,
  CAST(count(*) FILTER (WHERE hour = 5) AS BIGINT) AS ops_h05,
  CAST(count(*) FILTER (WHERE hour = 6) AS BIGINT) AS ops_h06,
  CAST(count(*) FILTER (WHERE hour = 7) AS BIGINT) AS ops_h07,
  CAST(count(*) FILTER (WHERE hour = 8) AS BIGINT) AS ops_h08,
  CAST(count(*) FILTER (WHERE hour = 9) AS BIGINT) AS ops_h09,
  CAST(count(*) FILTER (WHERE hour = 10) AS BIGINT) AS ops_h10,
  CAST(count(*) FILTER (WHERE hour = 11) AS BIGINT) AS ops_h11,
  CAST(count(*) FILTER (WHERE hour = 12) AS BIGINT) AS ops_h12,
  CAST(count(*) FILTER (WHERE hour = 13) AS BIGINT) AS ops_h13,
  CAST(count(*) FILTER (WHERE hour = 14) AS BIGINT) AS ops_h14,
  CAST(count(*) FILTER (WHERE hour = 15) AS BIGINT) AS ops_h15,
  CAST(count(*) FILTER (WHERE hour = 16) AS BIGINT) AS ops_h16,
  CAST(count(*) FILTER (WHERE hour = 17) AS BIGINT) AS ops_h17,
  CAST(count(*) FILTER (WHERE hour = 18) AS BIGINT) AS ops_h18,
  CAST(count(*) FILTER (WHERE hour = 19) AS BIGINT) AS ops_h19,
  CAST(count(*) FILTER (WHERE hour = 20) AS BIGINT) AS ops_h20,
  CAST(count(*) FILTER (WHERE hour = 21) AS BIGINT) AS ops_h21,
  CAST(count(*) FILTER (WHERE hour = 22) AS BIGINT) AS ops_h22,
  CAST(count(*) FILTER (WHERE hour = 23) AS BIGINT) AS ops_h23
FROM (SELECT uid, CASE WHEN regexp_matches(time, '^([01][0-9]|2[0-3]):') THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour FROM op_log) GROUP BY uid
