-- The floor(0.2 x distinct) most frequent non-null mode values.
WITH c AS (SELECT mode AS value, count(*) AS n FROM op_log WHERE mode IS NOT NULL GROUP BY mode),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, value) AS rank FROM c)
SELECT value, CAST(n AS BIGINT) AS n, CAST(rank AS INTEGER) AS rank FROM r
WHERE rank <= floor(0.2 * (SELECT count(*) FROM c))
