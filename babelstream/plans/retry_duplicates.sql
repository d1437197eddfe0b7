-- Groups of two or more records with equal topic, partition, key and payload bytes.
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM topic_messages WHERE payload IS NOT NULL
)
SELECT topic, kafka_partition, msg_key,
       count(*) AS records,
       min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM recs
GROUP BY topic, kafka_partition, msg_key, payload
HAVING count(*) >= 2
