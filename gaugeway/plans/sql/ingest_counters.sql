SELECT ingestor_id, count(*) FILTER (admitted) AS processed, count(*) FILTER (NOT admitted) AS dropped,
       dropped / nullif(processed + dropped, 0) AS drop_share
FROM (SELECT ingestor_id FROM ingestors UNION SELECT ingestor_id FROM messages)
LEFT JOIN queued_readings USING (ingestor_id)
GROUP BY ROLLUP (ingestor_id)
