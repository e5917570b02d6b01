WITH totals AS (
    SELECT ingestor_id, sum(n)::BIGINT AS readings, max(n) AS peak, capacity,
           sum(dropped)::BIGINT AS dropped_now
    FROM window_loads GROUP BY ALL
), trials AS (
    SELECT ingestor_id, size, sum(greatest(n - size, 0))::BIGINT AS lost
    FROM (SELECT ingestor_id, unnest(generate_series(1, peak)) AS size FROM totals)
    JOIN window_loads USING (ingestor_id)
    GROUP BY ALL
)
SELECT totals.*, min(size) AS needed, arg_min(lost, size) AS dropped_then
FROM totals JOIN trials USING (ingestor_id)
WHERE 100 * lost <= readings
GROUP BY ALL
