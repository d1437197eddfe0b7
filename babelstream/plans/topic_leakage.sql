-- Test records whose payload bytes also went to the training topic, with the number of such training records.
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, payload
    FROM topic_messages
    WHERE payload IS NOT NULL AND payload <> '\x22\x22'::BLOB
), train AS (
    SELECT payload, count(*) AS matches FROM recs WHERE topic = 'training' GROUP BY payload
)
SELECT r.kafka_partition, r.kafka_offset, t.matches
FROM recs r JOIN train t USING (payload)
WHERE r.topic = 'test'
