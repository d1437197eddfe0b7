-- Per topic partition: rows, distinct records, offset range and gaps, time range, keyed records.
WITH per_record AS (
    SELECT topic, kafka_partition, kafka_offset,
           count(*) AS copies, min(ts) AS ts, bool_or(msg_key IS NOT NULL) AS keyed
    FROM topic_messages
    GROUP BY topic, kafka_partition, kafka_offset
)
SELECT topic, kafka_partition,
       sum(copies)::BIGINT AS rows,
       count(*) AS records,
       min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       count(*) FILTER (WHERE keyed) AS keyed
FROM per_record
GROUP BY topic, kafka_partition
