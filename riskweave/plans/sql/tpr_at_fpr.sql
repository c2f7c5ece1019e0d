-- TPR at the lowest rank whose FPR is nearest each target rate.
WITH s AS (SELECT m.uid, m.score, t.tag FROM model_scores m JOIN user_tags t USING (uid) WHERE m.model = 'graph'),
tot AS (SELECT sum(tag) AS P, sum(1 - tag) AS N FROM s),
c AS (SELECT uid, score, tag, row_number() OVER (ORDER BY score DESC, uid) AS rank,
             sum(tag) OVER (ORDER BY score DESC, uid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp FROM s),
curve AS (SELECT c.*, rank - tp AS fp,
  CASE WHEN P > 0 AND N > 0 THEN CAST(tp AS DOUBLE) / P END AS tpr,
  CASE WHEN P > 0 AND N > 0 THEN CAST(rank - tp AS DOUBLE) / N END AS fpr FROM c, tot),
targets(target) AS (VALUES (0.001::DOUBLE), (0.005::DOUBLE), (0.01::DOUBLE)),
picked AS (SELECT t.target, arg_min(struct_pack(rank := c.rank, tpr := c.tpr, fpr := c.fpr), struct_pack(d := abs(c.fpr - t.target), r := c.rank)) AS p
           FROM targets t LEFT JOIN curve c ON c.fpr IS NOT NULL GROUP BY t.target)
SELECT target, CAST(p.rank AS BIGINT) AS rank, p.tpr AS tpr, p.fpr AS fpr FROM picked
