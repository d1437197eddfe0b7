-- The 20 busiest message keys with their share of records and the partitions they use.
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, msg_key
    FROM topic_messages
), per_key AS (
    SELECT msg_key, count(*) AS records, count(DISTINCT (topic, kafka_partition)) AS partitions
    FROM recs GROUP BY msg_key
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY records DESC, msg_key ASC NULLS LAST) AS rank
    FROM per_key
)
SELECT rank::INTEGER AS rank,
       CASE WHEN msg_key IS NULL THEN NULL
            ELSE coalesce(try(decode(msg_key)),
                          regexp_replace(msg_key::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g')) END AS msg_key,
       records,
       records / (SELECT count(*) FROM recs) AS share,
       partitions
FROM ranked WHERE rank <= 20
