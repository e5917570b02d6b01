WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY taken_at, reading_id) AS n,
           n - row_number() OVER (PARTITION BY sensor, value ORDER BY taken_at, reading_id) AS run,
           count(*) OVER (PARTITION BY sensor) AS total
    FROM measurements
)
SELECT sensor, arg_min(reading_id, n) AS first_reading_id, value, min(taken_at) AS start_at,
       max(taken_at) AS end_at, count(*) AS readings, bool_or(n = total) AS ongoing
FROM numbered
GROUP BY sensor, value, run
HAVING readings >= 6 AND end_at >= start_at + INTERVAL 1 HOUR
