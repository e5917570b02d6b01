SELECT seq, arrived_at, ingestor_id, topic, payload_bytes
FROM messages
WHERE subscribed
