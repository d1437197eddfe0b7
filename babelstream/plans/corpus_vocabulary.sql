-- Corpus tokens seen at least five times: text before the first comma, split on single
-- spaces, without non-ASCII, '#'/'@' tokens and tokens whose last 'https' starts at 0.
WITH toks AS (
    SELECT unnest(string_split(string_split(value, ',')[1], ' ')) AS token
    FROM tweet_lines WHERE strpos(value, ',') > 0
), kept AS (
    SELECT token FROM toks
    WHERE NOT regexp_matches(token, '[^\x00-\x7F]')
      AND strpos(token, '#') = 0 AND strpos(token, '@') = 0
      AND NOT (starts_with(token, 'https') AND strpos(substr(token, 2), 'https') = 0)
)
SELECT token AS word, count(*) AS n FROM kept GROUP BY token HAVING count(*) >= 5
