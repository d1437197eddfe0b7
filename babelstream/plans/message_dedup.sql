-- One row per (topic, kafka_partition, kafka_offset) with all columns of the record.
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
       msg_key, payload, topic, kafka_partition, kafka_offset, ts, ts_type
FROM topic_messages
