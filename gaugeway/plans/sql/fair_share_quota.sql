WITH turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY ingestor_id, window_start, sensor ORDER BY arrived_at, seq) AS turn
    FROM queued_readings
), shared AS (
    SELECT *, row_number() OVER (
        PARTITION BY ingestor_id, window_start ORDER BY turn, arrived_at, seq) AS place
    FROM turns
)
SELECT ingestor_id, sensor, count(*) AS readings,
       count(*) FILTER (admitted) AS first_come, count(*) FILTER (place <= capacity) AS fair
FROM shared
GROUP BY ALL
