-- Every top-level member of the payloads that are JSON objects, repeated keys included.
SELECT d.seq, d.arrived_at, m.id AS position, m.key AS name,
       translate(m.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS field,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(m.type)
            ELSE 'number' END AS json_type,
       m.value ->> '$' AS text
FROM payload_documents d, json_each(if(json_type(d.document) = 'OBJECT', d.document, '{}')) m
