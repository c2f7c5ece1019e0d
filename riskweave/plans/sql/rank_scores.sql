-- Labelled users with a graph score, ranked by descending score, ties by uid.
WITH s AS (SELECT m.uid, m.score, t.tag FROM model_scores m JOIN user_tags t USING (uid) WHERE m.model = 'graph'),
tot AS (SELECT sum(tag) AS P, sum(1 - tag) AS N FROM s),
c AS (SELECT uid, score, tag, row_number() OVER (ORDER BY score DESC, uid) AS rank,
             sum(tag) OVER (ORDER BY score DESC, uid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp FROM s),
curve AS (SELECT c.*, rank - tp AS fp,
  CASE WHEN P > 0 AND N > 0 THEN CAST(tp AS DOUBLE) / P END AS tpr,
  CASE WHEN P > 0 AND N > 0 THEN CAST(rank - tp AS DOUBLE) / N END AS fpr FROM c, tot)
SELECT uid, score, tag, CAST(rank AS BIGINT) AS rank FROM curve
