-- Per topic and second (idle seconds included): records, keyed records, payload bytes.
WITH recs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM topic_messages
), per_tick AS (
    SELECT topic, floor(epoch_us(ts) / 1000000)::BIGINT AS tick,
           count(*) AS records, count(msg_key) AS keyed,
           coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM recs GROUP BY ALL
), bounds AS (
    SELECT topic, min(tick) AS lo, max(tick) AS hi FROM per_tick GROUP BY topic
), ticks AS (
    SELECT topic, unnest(range(lo, hi + 1)) AS tick FROM bounds
)
SELECT t.topic, t.tick,
       coalesce(p.records, 0)::BIGINT AS records,
       coalesce(p.keyed, 0)::BIGINT AS keyed,
       coalesce(p.payload_bytes, 0)::BIGINT AS payload_bytes
FROM ticks t LEFT JOIN per_tick p USING (topic, tick)
