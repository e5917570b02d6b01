WITH branches AS (
    SELECT *, unnest(generate_series(1, len(string_split(topic, '/'))))::INT AS depth FROM messages
)
SELECT array_to_string(string_split(topic, '/')[:depth], '/') AS branch, depth,
       count(*) AS messages,
       count(*) FILTER (depth = len(string_split(topic, '/'))) AS own_messages,
       sum(payload_bytes)::BIGINT AS payload_bytes,
       count(DISTINCT topic) AS topics,
       count(DISTINCT ingestor_id) AS receivers
FROM branches
GROUP BY ALL
