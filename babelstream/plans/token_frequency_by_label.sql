-- The 20 most frequent matched tokens of usable records per label, with their share of that
-- label's matched tokens (model 600000_100).
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM topic_messages WHERE payload IS NOT NULL
), dec AS (
    SELECT replace(coalesce(try(decode(payload)),
                        replace(replace(replace(regexp_replace(payload::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
                                        '\x22', '"'), '\x27', ''''), '\x5C', '\')), '"', '') AS line
    FROM recs
), parsed AS (
    SELECT string_split(line, ',')[1] AS text,
           CASE WHEN regexp_full_match(trim(string_split(line, ',')[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(string_split(line, ',')[2]) AS DOUBLE) END AS label
    FROM dec WHERE strpos(line, ',') > 0
), toks AS (
    SELECT label, unnest(string_split(text, ' ')) AS token FROM parsed WHERE label IN (0.0, 1.0)
), matched AS (
    SELECT label, token FROM toks
    WHERE NOT regexp_matches(token, '[^\x00-\x7F]') AND strpos(token, '#') = 0
      AND strpos(token, '@') = 0 AND strpos(token, 'https') = 0
      AND token IN (SELECT word FROM word_vectors WHERE model_id = '600000_100')
), counts AS (
    SELECT label, token, count(*) AS n FROM matched GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, token ASC) AS rank,
           n / sum(n) OVER (PARTITION BY label) AS share
    FROM counts
)
SELECT label, rank::INTEGER AS rank, token, n, share FROM ranked WHERE rank <= 20
