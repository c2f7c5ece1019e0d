-- One row per user of either table: labelled, to score, and the smallest label.
SELECT uid, bool_or(labelled) AS labelled, bool_or(to_score) AS to_score, min(tag) AS tag
FROM (SELECT uid, true AS labelled, false AS to_score, tag FROM user_tags
      UNION ALL SELECT uid, false, true, CAST(NULL AS INTEGER) FROM score_requests)
GROUP BY uid
