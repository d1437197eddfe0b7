-- Pairs of stored models a < b: distinct words of each, shared words and Jaccard index.
WITH w AS (SELECT DISTINCT model_id, word FROM word_vectors),
sizes AS (SELECT model_id, count(*) AS words FROM w GROUP BY model_id),
pairs AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, a.words AS words_a, b.words AS words_b
    FROM sizes a JOIN sizes b ON a.model_id < b.model_id
), shared AS (
    SELECT x.model_id AS model_a, y.model_id AS model_b, count(*) AS shared
    FROM w x JOIN w y ON x.word = y.word AND x.model_id < y.model_id
    GROUP BY ALL
)
SELECT p.model_a, p.model_b, p.words_a, p.words_b,
       coalesce(s.shared, 0) AS shared,
       coalesce(s.shared, 0) / (p.words_a + p.words_b - coalesce(s.shared, 0)) AS jaccard
FROM pairs p LEFT JOIN shared s USING (model_a, model_b)
