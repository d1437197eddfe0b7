-- Per topic and label: records and min/max/mean of text length in code points and in tokens.
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM topic_messages WHERE payload IS NOT NULL
), dec AS (
    SELECT topic, replace(coalesce(try(decode(payload)),
                        replace(replace(replace(regexp_replace(payload::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
                                        '\x22', '"'), '\x27', ''''), '\x5C', '\')), '"', '') AS line
    FROM recs
), parsed AS (
    SELECT topic, string_split(line, ',')[1] AS text, trim(string_split(line, ',')[2]) AS f
    FROM dec WHERE strpos(line, ',') > 0
), labelled AS (
    SELECT topic, text,
           CASE WHEN regexp_full_match(f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(f AS DOUBLE) END AS label
    FROM parsed
)
SELECT topic, label, count(*) AS records,
       min(length(text))::BIGINT AS min_chars, max(length(text))::BIGINT AS max_chars, avg(length(text)) AS mean_chars,
       min(len(string_split(text, ' ')))::BIGINT AS min_tokens, max(len(string_split(text, ' ')))::BIGINT AS max_tokens,
       avg(len(string_split(text, ' '))) AS mean_tokens
FROM labelled WHERE label IN (0.0, 1.0)
GROUP BY topic, label
