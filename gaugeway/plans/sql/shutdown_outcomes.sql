SELECT first(log_id ORDER BY logged_at, log_id) AS log_id, ingestor_id,
       min(logged_at) AS started_at, max(logged_at) AS last_at, count(*) AS entries,
       CASE last(entry ORDER BY logged_at, log_id)
                FILTER (entry IN ('STOP drained', 'STOP timed out', 'STOP requested'))
           WHEN 'STOP drained' THEN 'drained' WHEN 'STOP timed out' THEN 'timed_out'
           WHEN 'STOP requested' THEN 'killed' ELSE 'no_stop' END AS outcome,
       epoch_us(lead(started_at) OVER (PARTITION BY ingestor_id ORDER BY run))
           - epoch_us(last_at) AS downtime_us
FROM log_entries
WHERE run > 0
GROUP BY ingestor_id, run
