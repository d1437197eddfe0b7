-- Per topic and label of stream_featurize's rows: examples, mean feature vector and its length.
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM topic_messages WHERE payload IS NOT NULL
), dec AS (
    SELECT topic, kafka_partition, kafka_offset, floor(epoch_us(ts) / 1000000)::BIGINT AS tick,
           replace(coalesce(try(decode(payload)),
                        replace(replace(replace(regexp_replace(payload::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
                                        '\x22', '"'), '\x27', ''''), '\x5C', '\')), '"', '') AS line
    FROM recs
), parsed AS (
    SELECT topic, kafka_partition, kafka_offset, tick, string_split(line, ',')[1] AS text,
           CASE WHEN regexp_full_match(trim(string_split(line, ',')[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(string_split(line, ',')[2]) AS DOUBLE) END AS label
    FROM dec WHERE strpos(line, ',') > 0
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
, feats AS (
    SELECT topic, label, list_transform(sums, lambda s: s / d) AS features FROM per_record
), comps AS (
    SELECT topic, label, i, avg(features[i]) AS m
    FROM feats, range(1, 101) AS r(i) GROUP BY ALL
), examples AS (
    SELECT topic, label, count(*) AS examples FROM feats GROUP BY ALL
)
SELECT e.topic, e.label, e.examples, list(c.m ORDER BY c.i) AS centroid, sqrt(sum(c.m * c.m)) AS norm
FROM examples e JOIN comps c USING (topic, label)
GROUP BY e.topic, e.label, e.examples
