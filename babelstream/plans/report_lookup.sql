-- The newest complete archived report for training 30 s and test 30 s (ties: greatest path).
WITH parsed AS (
    SELECT * FROM (
        WITH named AS (
            SELECT path, content, modified_at, regexp_extract(path, '([^/]*)$', 1) AS name FROM report_files
        ), reports AS (
            SELECT path, content, modified_at,
                   TRY_CAST(regexp_extract(name, '^analysis_([0-9]+)_([0-9]+)\.txt$', 1) AS INTEGER) AS training_seconds,
                   TRY_CAST(regexp_extract(name, '^analysis_([0-9]+)_([0-9]+)\.txt$', 2) AS INTEGER) AS test_seconds
            FROM named WHERE regexp_full_match(name, 'analysis_[0-9]+_[0-9]+\.txt')
        ), lines AS (
            SELECT path, generate_subscripts(string_split(content, chr(10)), 1) AS pos,
                   unnest(string_split(content, chr(10))) AS raw
            FROM reports
        ), kv AS (
            SELECT path, pos, regexp_extract(regexp_replace(raw, '\r$', ''), '^([^:]*): ', 1) AS name,
                   trim(regexp_extract(regexp_replace(raw, '\r$', ''), '^[^:]*: (.*)$', 1)) AS value
            FROM lines WHERE regexp_matches(regexp_replace(raw, '\r$', ''), '^[^:]*: ')
        ), last AS (
            SELECT path,
                   arg_max(value, pos) FILTER (WHERE name = 'true it') AS true_it,
                   arg_max(value, pos) FILTER (WHERE name = 'true en') AS true_en,
                   arg_max(value, pos) FILTER (WHERE name = 'false it') AS false_it,
                   arg_max(value, pos) FILTER (WHERE name = 'false en') AS false_en,
                   arg_max(value, pos) FILTER (WHERE name = 'accuracy') AS accuracy,
                   arg_max(value, pos) FILTER (WHERE name = 'tot test') AS tot_test,
                   arg_max(value, pos) FILTER (WHERE name = 'true_pos') AS true_pos
            FROM kv GROUP BY path
        )
        SELECT r.path, r.training_seconds, r.test_seconds,
               CASE WHEN regexp_full_match(l.true_it, '[+-]?[0-9]+') THEN TRY_CAST(l.true_it AS BIGINT) END AS true_it,
               CASE WHEN regexp_full_match(l.true_en, '[+-]?[0-9]+') THEN TRY_CAST(l.true_en AS BIGINT) END AS true_en,
               CASE WHEN regexp_full_match(l.false_it, '[+-]?[0-9]+') THEN TRY_CAST(l.false_it AS BIGINT) END AS false_it,
               CASE WHEN regexp_full_match(l.false_en, '[+-]?[0-9]+') THEN TRY_CAST(l.false_en AS BIGINT) END AS false_en,
               CASE WHEN regexp_full_match(l.accuracy, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      OR regexp_full_match(lower(l.accuracy), '[+-]?(nan|inf|infinity)')
                    THEN TRY_CAST(l.accuracy AS DOUBLE) END AS accuracy,
               CASE WHEN regexp_full_match(l.tot_test, '[+-]?[0-9]+') THEN TRY_CAST(l.tot_test AS BIGINT) END AS tot_test,
               CASE WHEN regexp_full_match(l.true_pos, '[+-]?[0-9]+') THEN TRY_CAST(l.true_pos AS BIGINT) END AS true_pos,
               r.modified_at
        FROM reports r LEFT JOIN last l USING (path)
    )
)
SELECT path, training_seconds, test_seconds, true_it, true_en, false_it, false_en, accuracy, tot_test, true_pos,
       modified_at
FROM parsed
WHERE training_seconds = 30 AND test_seconds = 30
  AND true_it IS NOT NULL AND true_en IS NOT NULL AND false_it IS NOT NULL AND false_en IS NOT NULL
  AND accuracy IS NOT NULL AND tot_test IS NOT NULL AND true_pos IS NOT NULL
ORDER BY modified_at DESC, path DESC
LIMIT 1
