-- What five document filters remove in each of their 120 orders, per language (DuckDB).
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT w.part,
        [len(words) < 200, 100 * len(list_distinct(words)) < 50 * len(words),
         100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text), regexp_matches(text, '[#$%&*|]'),
         doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails,
        coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM words w LEFT JOIN labels l USING (doc_id)
), letters AS (
    SELECT unnest(range(1, 6)) AS i
), orders AS (
    SELECT [a.i, b.i, c.i, d.i, e.i] AS places
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5
), cells AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS n_good, count(*) FILTER (toxic) AS n_toxic FROM failures GROUP BY part, fails
), steps AS (
    SELECT c.*, o.places, s.i AS step, c.fails[o.places[s.i]] AS failing,
        len(list_filter(o.places[1:s.i - 1], lambda p: c.fails[p])) > 0 AS gone,
        len(list_filter(c.fails, lambda f: f)) AS n_fails
    FROM cells c, orders o, letters s
), counted AS (
    SELECT part, places, step,
        coalesce(sum(n) FILTER (NOT failing AND NOT gone), 0) AS kept, coalesce(sum(n) FILTER (failing AND NOT gone), 0) AS removed,
        coalesce(sum(n) FILTER (failing AND gone), 0) AS redundant, coalesce(sum(n) FILTER (failing AND n_fails = 1), 0) AS unique_fails,
        coalesce(sum(n_good) FILTER (failing AND NOT gone), 0) AS good_lost, coalesce(sum(n_toxic) FILTER (failing AND NOT gone), 0) AS toxic_lost
    FROM steps GROUP BY part, places, step
)
SELECT part, array_to_string(list_transform(places, lambda p: substr('ABCDE', p, 1)), '') AS filter_order, step::INT AS step,
    kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant, unique_fails::BIGINT AS unique_fails,
    good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
    sum(removed) OVER (PARTITION BY part, places[step])::BIGINT AS shapley
FROM counted
