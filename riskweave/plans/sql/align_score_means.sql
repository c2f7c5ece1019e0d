-- Graph scores of users to score rescaled so their mean equals the behaviour scores' mean.
WITH p AS (SELECT uid, max(score) FILTER (WHERE model = 'behaviour') AS s1, max(score) FILTER (WHERE model = 'graph') AS s2
           FROM model_scores WHERE uid IN (SELECT uid FROM score_requests) GROUP BY uid),
b AS (SELECT * FROM p WHERE s1 IS NOT NULL AND s2 IS NOT NULL),
m AS (SELECT avg(s1) AS m1, avg(s2) AS m2 FROM b),
a AS (SELECT uid, s1, s2, s2 / (m2 / m1) AS s2_aligned FROM b, m)
SELECT uid, s1, s2, s2_aligned FROM a
