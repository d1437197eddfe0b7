-- Corpus tokens kept by the corpus 'https' rule but dropped by the stream rule.
WITH toks AS (
    SELECT unnest(string_split(string_split(value, ',')[1], ' ')) AS token
    FROM tweet_lines WHERE strpos(value, ',') > 0
)
SELECT token, count(*) AS n FROM toks
WHERE NOT regexp_matches(token, '[^\x00-\x7F]')
  AND strpos(token, '#') = 0 AND strpos(token, '@') = 0
  AND strpos(token, 'https') > 0
  AND NOT (starts_with(token, 'https') AND strpos(substr(token, 2), 'https') = 0)
GROUP BY token
