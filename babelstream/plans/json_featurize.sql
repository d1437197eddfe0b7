-- As stream_featurize, decoding each payload as exactly one JSON string literal (escapes resolved).
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM topic_messages WHERE payload IS NOT NULL
), dec AS (
    SELECT topic, kafka_partition, kafka_offset, floor(epoch_us(ts) / 1000000)::BIGINT AS tick,
           CASE WHEN regexp_full_match(regexp_replace(try(decode(payload)), '\\(["\\/bfnrt]|u[0-9a-fA-F]{4})', 'x', 'g'),
                                       '[ \t\n\r]*"[^"\\\x00-\x1f]*"[ \t\n\r]*')
                THEN json_extract_string(trim(try(decode(payload)), ' ' || chr(9) || chr(10) || chr(13)), '$') END AS line
    FROM recs
), parsed AS (
    SELECT topic, kafka_partition, kafka_offset, tick, string_split(line, ',')[1] AS text,
           CASE WHEN regexp_full_match(trim(string_split(line, ',')[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(string_split(line, ',')[2]) AS DOUBLE) END AS label
    FROM dec WHERE line IS NOT NULL AND strpos(line, ',') > 0
), toks AS (
    SELECT topic, kafka_partition, kafka_offset, tick, label, unnest(string_split(text, ' ')) AS token
    FROM parsed WHERE label IN (0.0, 1.0)
), model AS (
    SELECT DISTINCT ON (word) word, vector FROM word_vectors WHERE model_id = '600000_100'
), matched AS (
    SELECT t.topic, t.kafka_partition, t.kafka_offset, t.tick, t.label, m.vector
    FROM toks t JOIN model m ON t.token = m.word
    WHERE NOT regexp_matches(t.token, '[^\x00-\x7F]') AND strpos(t.token, '#') = 0
      AND strpos(t.token, '@') = 0 AND strpos(t.token, 'https') = 0
), per_record AS (
    SELECT topic, kafka_partition, kafka_offset, tick, label, count(*) AS n_known,
           list_reduce(list(list_transform(vector, lambda x: x::DOUBLE)),
                       lambda a, b: list_transform(list_zip(a, b), lambda p: p[1] + p[2])) AS sums,
           len(first(vector)) AS d
    FROM matched GROUP BY ALL
)
SELECT topic, kafka_partition, kafka_offset, tick, label, n_known::INTEGER AS n_known,
       list_transform(sums, lambda s: s / d) AS features
FROM per_record
