-- Behaviour and graph scores side by side per user, null where a model has no score.
SELECT uid, max(score) FILTER (WHERE model = 'behaviour') AS s1, max(score) FILTER (WHERE model = 'graph') AS s2
FROM model_scores WHERE model IN ('behaviour', 'graph') GROUP BY uid
