WITH RECURSIVE ranked AS (
    SELECT *, CASE WHEN parent_id IS NULL THEN 1 ELSE
        row_number() OVER (PARTITION BY parent_id ORDER BY CASE WHEN isnan(score) THEN NULL ELSE score END DESC NULLS LAST, message_id) END AS answer_rank
    FROM messages
), trees AS (
    SELECT message_id, message_id AS tree_id, 0 AS depth, true AS best_branch FROM ranked WHERE parent_id IS NULL
    UNION ALL
    SELECT r.message_id, t.tree_id, t.depth + 1, t.best_branch AND r.answer_rank = 1
    FROM trees t JOIN ranked r ON r.parent_id = t.message_id
)
SELECT r.message_id, r.parent_id, t.tree_id, t.depth, r.role, r.text, r.score,
    (SELECT count(*) FROM messages a WHERE a.parent_id = r.message_id) AS n_answers, r.answer_rank::INT AS answer_rank, t.best_branch
FROM trees t JOIN ranked r USING (message_id)
