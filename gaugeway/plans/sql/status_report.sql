WITH counted AS (
    SELECT ingestor_id, window_start, w.processed AS used, capacity,
           w.processed / capacity * 100 AS percent,
           (sum(w.processed) OVER so_far)::BIGINT AS processed,
           (sum(w.dropped) OVER so_far)::BIGINT AS dropped
    FROM window_loads w
    WINDOW so_far AS (PARTITION BY ingestor_id ORDER BY window_start)
)
SELECT *, printf('QUEUE %d/%d (%.1f%%) processed=%d dropped=%d',
                 used, capacity, percent, processed, dropped) AS line
FROM counted
