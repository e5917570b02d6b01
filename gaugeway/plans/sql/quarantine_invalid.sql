SELECT seq, ingestor_id, arrived_at, topic, error, lower(hex(payload)) AS payload_hex
FROM judged_messages
WHERE error IS NOT NULL
