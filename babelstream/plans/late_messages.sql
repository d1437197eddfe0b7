-- Records created before the newest record sent earlier in the same partition, and by how much.
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, ts
    FROM topic_messages
), prev AS (
    SELECT *, max(ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM recs
)
SELECT topic, kafka_partition, kafka_offset, ts,
       (epoch_us(prev_max) - epoch_us(ts)) / 1000000.0 AS lateness_seconds
FROM prev WHERE ts < prev_max
