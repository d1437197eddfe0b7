-- Per model id in metadata or vectors: row and word counts, bad lengths, non-finite vectors, ok flag.
WITH stats AS (
    SELECT w.model_id,
           count(*) AS rows,
           count(DISTINCT w.word) AS distinct_words,
           count(*) FILTER (WHERE m.vector_size IS NULL OR len(w.vector) <> m.vector_size) AS bad_length,
           count(*) FILTER (WHERE list_bool_or(list_transform(w.vector,
               lambda x: x IS NULL OR isnan(x) OR isinf(x)))) AS non_finite
    FROM word_vectors w LEFT JOIN vector_models m USING (model_id)
    GROUP BY w.model_id
), joined AS (
    SELECT coalesce(m.model_id, s.model_id) AS model_id,
           m.model_id IS NOT NULL AS in_metadata,
           coalesce(s.rows, 0) AS rows,
           coalesce(s.distinct_words, 0) AS distinct_words,
           coalesce(s.bad_length, 0) AS bad_length,
           coalesce(s.non_finite, 0) AS non_finite,
           m.vector_size, m.num_words
    FROM vector_models m FULL JOIN stats s USING (model_id)
)
SELECT *, coalesce(in_metadata AND rows > 0 AND rows = distinct_words AND distinct_words = num_words
                   AND bad_length = 0 AND non_finite = 0, false) AS ok
FROM joined
