-- Per topic: usable examples, Italian (0) and English (1) counts, majority-class share.
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM topic_messages
), dec AS (
    SELECT topic, kafka_partition, kafka_offset, payload IS NULL AS is_null,
           replace(coalesce(try(decode(payload)),
                        replace(replace(replace(regexp_replace(payload::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
                                        '\x22', '"'), '\x27', ''''), '\x5C', '\')), '"', '') AS line
    FROM recs
), words AS (
    SELECT DISTINCT word FROM word_vectors WHERE model_id = '600000_100'
), toks AS (
    SELECT topic, kafka_partition, kafka_offset, unnest(string_split(string_split(line, ',')[1], ' ')) AS token
    FROM dec WHERE strpos(line, ',') > 0
), known AS (
    SELECT topic, kafka_partition, kafka_offset, count(*) AS n_known
    FROM toks JOIN words ON token = word
    WHERE NOT regexp_matches(token, '[^\x00-\x7F]') AND strpos(token, '#') = 0 AND strpos(token, '@') = 0
      AND strpos(token, 'https') = 0
    GROUP BY ALL
), labelled AS (
    SELECT d.*, coalesce(k.n_known, 0) AS n_known,
           CASE WHEN regexp_full_match(trim(string_split(line, ',')[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(string_split(line, ',')[2]) AS DOUBLE) END AS label
    FROM dec d LEFT JOIN known k USING (topic, kafka_partition, kafka_offset)
)
, ok AS (SELECT * FROM labelled WHERE NOT is_null AND strpos(line, ',') > 0 AND n_known > 0 AND label IN (0.0, 1.0))
SELECT topic, count(label) AS examples,
       count(*) FILTER (WHERE label = 0.0) AS italian,
       count(*) FILTER (WHERE label = 1.0) AS english,
       greatest(count(*) FILTER (WHERE label = 0.0), count(*) FILTER (WHERE label = 1.0)) / nullif(count(label), 0) AS majority_share
FROM (SELECT DISTINCT topic FROM topic_messages) LEFT JOIN (SELECT topic, label FROM ok) USING (topic) GROUP BY topic
