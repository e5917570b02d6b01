-- The message log, with times as plain UTC.
SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, ingestor_id, topic, payload,
       topic = 'sensors' OR starts_with(topic, 'sensors/') AS subscribed,
       coalesce(octet_length(payload), 0)::BIGINT AS payload_bytes
FROM broker_messages
