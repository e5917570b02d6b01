SELECT seq, arrived_at, ingestor_id, topic, sha256(payload) AS payload_sha256
FROM messages
