-- Vocabulary size (words seen at least five times) of the first 10%, 20%, 50% and 100% of lines.
WITH n AS (SELECT count(*) AS n FROM tweet_lines),
pos AS (SELECT value, row_number() OVER (ORDER BY line_no) - 1 AS position FROM tweet_lines),
fr AS (SELECT * FROM (VALUES (0.1, 100), (0.2, 200), (0.5, 500), (1.0, 1000)) AS f(fraction, permille)),
sizes AS (SELECT fraction, (n * permille) // 1000 AS prefix_rows FROM fr, n),
toks AS (
    SELECT position, unnest(string_split(string_split(value, ',')[1], ' ')) AS token
    FROM pos WHERE strpos(value, ',') > 0
), kept AS (
    SELECT position, token FROM toks
    WHERE NOT regexp_matches(token, '[^\x00-\x7F]')
      AND strpos(token, '#') = 0 AND strpos(token, '@') = 0
      AND NOT (starts_with(token, 'https') AND strpos(substr(token, 2), 'https') = 0)
), counts AS (
    SELECT s.fraction, s.prefix_rows, k.token, count(*) AS c
    FROM sizes s JOIN kept k ON k.position < s.prefix_rows
    GROUP BY ALL
)
SELECT s.fraction::DOUBLE AS fraction, s.prefix_rows::BIGINT AS prefix_rows,
       count(c.token) FILTER (WHERE c.c >= 5) AS num_words
FROM sizes s LEFT JOIN counts c USING (fraction, prefix_rows)
GROUP BY ALL
