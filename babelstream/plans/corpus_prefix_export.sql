-- The first N lines by line_no for N = floor(n / 10) and N = n, with their 0-based position.
WITH n AS (SELECT count(*) AS n FROM tweet_lines),
sizes AS (SELECT n // 10 AS prefix_rows FROM n UNION SELECT n FROM n),
pos AS (SELECT line_no, value, row_number() OVER (ORDER BY line_no) - 1 AS position FROM tweet_lines)
SELECT s.prefix_rows::BIGINT AS prefix_rows, p.position::BIGINT AS position, p.line_no, p.value
FROM sizes s JOIN pos p ON p.position < s.prefix_rows
