-- For every model in word_vectors: kept message tokens, known ones, distinct counts,
-- comma-bearing records, covered records and coverage.
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM topic_messages WHERE payload IS NOT NULL
), dec AS (
    SELECT topic, kafka_partition, kafka_offset, replace(coalesce(try(decode(payload)),
                        replace(replace(replace(regexp_replace(payload::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
                                        '\x22', '"'), '\x27', ''''), '\x5C', '\')), '"', '') AS line
    FROM recs
), texts AS (
    SELECT topic, kafka_partition, kafka_offset, string_split(line, ',')[1] AS text FROM dec WHERE strpos(line, ',') > 0
), toks AS (
    SELECT topic, kafka_partition, kafka_offset, unnest(string_split(text, ' ')) AS token FROM texts
), kept AS (
    SELECT * FROM toks
    WHERE NOT regexp_matches(token, '[^\x00-\x7F]') AND strpos(token, '#') = 0
      AND strpos(token, '@') = 0 AND strpos(token, 'https') = 0
), words AS (
    SELECT DISTINCT model_id, word FROM word_vectors
), per_model AS (
    SELECT w.model_id, count(*) AS known, count(DISTINCT k.token) AS distinct_known,
           count(DISTINCT (k.topic, k.kafka_partition, k.kafka_offset)) AS covered
    FROM kept k JOIN words w ON k.token = w.word GROUP BY w.model_id
), totals AS (
    SELECT count(*) AS tokens, count(DISTINCT token) AS distinct_tokens FROM kept
)
SELECT m.model_id, t.tokens, coalesce(p.known, 0) AS known, t.distinct_tokens,
       coalesce(p.distinct_known, 0) AS distinct_known, (SELECT count(*) FROM texts) AS records,
       coalesce(p.covered, 0) AS covered,
       CASE WHEN t.tokens > 0 THEN coalesce(p.known, 0) / t.tokens END AS coverage
FROM (SELECT DISTINCT model_id FROM word_vectors) m CROSS JOIN totals t
LEFT JOIN per_model p USING (model_id)
