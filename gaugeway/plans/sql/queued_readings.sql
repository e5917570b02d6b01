-- Valid readings with their ingestor's capacity and whether that admits them.
SELECT r.*, if(i.queue_size > 0, i.queue_size, 1000)::BIGINT AS capacity,
       row_number() OVER (PARTITION BY ingestor_id, window_start ORDER BY arrived_at, seq)
           <= capacity AS admitted
FROM valid_readings r
LEFT JOIN ingestors i USING (ingestor_id)
