-- The 50 most frequent non-empty kept message tokens that model 600000_100 does not know.
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM topic_messages WHERE payload IS NOT NULL
), dec AS (
    SELECT replace(coalesce(try(decode(payload)),
                        replace(replace(replace(regexp_replace(payload::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
                                        '\x22', '"'), '\x27', ''''), '\x5C', '\')), '"', '') AS line
    FROM recs
), toks AS (
    SELECT unnest(string_split(string_split(line, ',')[1], ' ')) AS token FROM dec WHERE strpos(line, ',') > 0
), unknown AS (
    SELECT token, count(*) AS n FROM toks
    WHERE token <> '' AND NOT regexp_matches(token, '[^\x00-\x7F]') AND strpos(token, '#') = 0
      AND strpos(token, '@') = 0 AND strpos(token, 'https') = 0
      AND token NOT IN (SELECT word FROM word_vectors WHERE model_id = '600000_100')
    GROUP BY token
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY n DESC, token ASC) AS rank FROM unknown
)
SELECT rank::INTEGER AS rank, token, n FROM ranked WHERE rank <= 50
