SELECT seq, ingestor_id, sensor, value, seconds, nanos
FROM judged_messages
WHERE error IS NULL
