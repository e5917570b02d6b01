-- What each ingestor admitted and dropped in each window.
SELECT ingestor_id, window_start, capacity, count(*) AS n,
       count(*) FILTER (admitted) AS processed, count(*) FILTER (NOT admitted) AS dropped
FROM queued_readings
GROUP BY ALL
