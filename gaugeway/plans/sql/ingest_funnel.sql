SELECT date_trunc('hour', m.arrived_at) AS hour_start, count(*) AS received,
       sum(payload_bytes)::BIGINT AS payload_bytes,
       count(*) FILTER (NOT subscribed) AS off_topic,
       count(*) FILTER (error = 'malformed_json') AS malformed_json,
       count(*) FILTER (error = 'not_object') AS not_object,
       count(*) FILTER (error = 'bad_sensor') AS bad_sensor,
       count(*) FILTER (error = 'bad_value') AS bad_value,
       count(*) FILTER (error = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (NOT admitted) AS dropped,
       count(*) FILTER (admitted) AS processed,
       count(DISTINCT m.ingestor_id) AS active_ingestors
FROM messages m LEFT JOIN judged_messages USING (seq) LEFT JOIN queued_readings USING (seq)
GROUP BY 1
