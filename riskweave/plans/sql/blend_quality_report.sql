-- Weighted TPR of the blended score and of each model alone, on the labelled users that both models scored.
WITH paired AS (SELECT uid, any_value(tag) AS tag, max(score) FILTER (model = 'behaviour') AS s1, max(score) FILTER (model = 'graph') AS s2
                FROM model_scores JOIN user_tags USING (uid) GROUP BY uid HAVING s1 IS NOT NULL AND s2 IS NOT NULL),
means AS (SELECT avg(s1) AS m1, avg(s2) AS m2 FROM paired),
s AS (SELECT 'behaviour' AS model, uid, s1 AS score, tag FROM paired UNION ALL SELECT 'graph', uid, s2, tag FROM paired
      UNION ALL SELECT 'blend', uid, pow(s1, 0.4) * pow(s2 / (m2 / m1), 0.5), tag FROM paired, means),
tot AS (SELECT model, sum(tag) AS P, sum(1 - tag) AS N, count(*) AS n_rows FROM s GROUP BY model),
c AS (SELECT model, uid, row_number() OVER (PARTITION BY model ORDER BY score DESC, uid) AS rank,
             sum(tag) OVER (PARTITION BY model ORDER BY score DESC, uid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp
      FROM s),
curve AS (SELECT c.*, CASE WHEN P > 0 AND N > 0 THEN CAST(tp AS DOUBLE) / P END AS tpr,
          CASE WHEN P > 0 AND N > 0 THEN CAST(rank - tp AS DOUBLE) / N END AS fpr FROM c JOIN tot USING (model)),
targets(target, w) AS (VALUES (0.001::DOUBLE, 0.4::DOUBLE), (0.005::DOUBLE, 0.3::DOUBLE), (0.01::DOUBLE, 0.3::DOUBLE)),
picked AS (SELECT c.model, t.target, t.w, arg_min(c.tpr, struct_pack(d := abs(c.fpr - t.target), r := c.rank)) AS tpr
           FROM curve c, targets t WHERE c.fpr IS NOT NULL GROUP BY c.model, t.target, t.w),
wt AS (SELECT model, CASE WHEN count(tpr) = 3 THEN sum(tpr * w) END AS weighted_tpr FROM picked GROUP BY model)
SELECT tot.model, CAST(tot.n_rows AS BIGINT) AS n_users, CAST(tot.P AS BIGINT) AS n_positive, wt.weighted_tpr
FROM tot LEFT JOIN wt USING (model)
