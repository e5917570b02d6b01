-- Each subscribed message with its error or, as sent, its fields.
SELECT d.seq, d.arrived_at, d.ingestor_id, d.topic, d.payload,
       CASE WHEN d.document IS NULL THEN 'malformed_json'
            WHEN json_type(d.document) NOT IN ('OBJECT', 'NULL') THEN 'not_object'
            ELSE v.error END AS error,
       v.sensor, v.value, v.seconds, v.nanos
FROM payload_documents d
LEFT JOIN member_verdicts v ON v.seq = d.seq AND NOT v.is_repaired
