-- The subscribed messages that decode, with defaults filled.
SELECT seq, arrived_at, ingestor_id, topic,
       time_bucket(INTERVAL 5 SECOND, arrived_at) AS window_start,
       coalesce(sensor, '') AS sensor, coalesce(value, 0) AS value,
       coalesce(seconds, -62135596800) AS seconds, coalesce(nanos, 0) AS nanos
FROM judged_messages
WHERE error IS NULL
