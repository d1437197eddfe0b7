-- Per topic: comma-bearing records, their tokens, tokens dropped by each rule (first rule wins),
-- kept, empty kept and known kept tokens (model 600000_100).
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM topic_messages WHERE payload IS NOT NULL
), dec AS (
    SELECT topic, replace(coalesce(try(decode(payload)),
                        replace(replace(replace(regexp_replace(payload::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
                                        '\x22', '"'), '\x27', ''''), '\x5C', '\')), '"', '') AS line
    FROM recs
), texts AS (
    SELECT topic, string_split(line, ',')[1] AS text FROM dec WHERE strpos(line, ',') > 0
), toks AS (
    SELECT topic, unnest(string_split(text, ' ')) AS token FROM texts
), words AS (
    SELECT DISTINCT word FROM word_vectors WHERE model_id = '600000_100'
), why AS (
    SELECT topic, token,
           CASE WHEN regexp_matches(token, '[^\x00-\x7F]') THEN 'non_ascii'
                WHEN strpos(token, '#') > 0 OR strpos(token, '@') > 0 THEN 'social'
                WHEN strpos(token, 'https') > 0 THEN 'https' END AS reason,
           token IN (SELECT word FROM words) AS known
    FROM toks
), per_topic AS (
    SELECT topic, count(*) AS tokens,
           count(*) FILTER (WHERE reason = 'non_ascii') AS non_ascii,
           count(*) FILTER (WHERE reason = 'social') AS social,
           count(*) FILTER (WHERE reason = 'https') AS https,
           count(*) FILTER (WHERE reason IS NULL) AS kept,
           count(*) FILTER (WHERE reason IS NULL AND token = '') AS empty,
           count(*) FILTER (WHERE reason IS NULL AND known) AS known
    FROM why GROUP BY topic
)
SELECT p.topic, r.records, p.tokens, p.non_ascii, p.social, p.https, p.kept, p.empty, p.known
FROM per_topic p JOIN (SELECT topic, count(*) AS records FROM texts GROUP BY topic) r USING (topic)
