-- Test-slice lines (default replay: skip 40%, 30 + 30 ticks of n/100 lines) whose line, without
-- trailing white space, already appeared in the skipped prefix or the training slice.
WITH n AS (SELECT count(*) AS n FROM tweet_lines),
p AS (SELECT (n * 4) // 10 AS s, greatest(1, n // 100) AS r FROM n),
pos AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS position,
           regexp_replace(value, '[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') AS line
    FROM tweet_lines
), earlier AS (
    SELECT line, min(position) AS first_pos, min(line_no) AS first_match
    FROM pos, p WHERE position < s + 30 * r AND line <> '' GROUP BY line
)
SELECT t.line_no, ((t.position - p.s) // p.r)::BIGINT AS tick, e.first_match,
       CASE WHEN e.first_pos < p.s THEN 'prefix' ELSE 'training' END AS phase
FROM pos t, p JOIN earlier e ON true
WHERE t.line = e.line AND t.position >= p.s + 30 * p.r AND t.position < p.s + 60 * p.r AND t.line <> ''
