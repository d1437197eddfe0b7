-- Distinct raw label fields of comma-bearing records, their record counts, acceptance and value.
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM topic_messages WHERE payload IS NOT NULL
), dec AS (
    SELECT replace(coalesce(try(decode(payload)),
                        replace(replace(replace(regexp_replace(payload::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
                                        '\x22', '"'), '\x27', ''''), '\x5C', '\')), '"', '') AS line
    FROM recs
), fields AS (
    SELECT string_split(line, ',')[2] AS label_field FROM dec WHERE strpos(line, ',') > 0
), counted AS (
    SELECT label_field, count(*) AS records FROM fields GROUP BY label_field
), valued AS (
    SELECT *, CASE WHEN regexp_full_match(trim(label_field), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(trim(label_field) AS DOUBLE) END AS value
    FROM counted
)
SELECT label_field, records, coalesce(value IN (0.0, 1.0), false) AS accepted, value FROM valued
