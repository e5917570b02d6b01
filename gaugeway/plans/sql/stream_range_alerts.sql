WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY queued_at, reading_id) AS n,
           count(*) OVER (PARTITION BY sensor) AS total, value < 10 OR value >= 30 AS is_out
    FROM measurements
), changes AS (
    SELECT * FROM numbered
    WHERE is_out OR value BETWEEN 11 AND 29
    QUALIFY is_out != lag(is_out, 1, false) OVER (PARTITION BY sensor ORDER BY n)
)
SELECT sensor, reading_id, queued_at AS opened_at, if(value < 10, 'low', 'high') AS side,
       lead(queued_at) OVER in_order AS cleared_at,
       coalesce(lead(n) OVER in_order, total + 1) - n AS readings
FROM changes
WINDOW in_order AS (PARTITION BY sensor ORDER BY n)
QUALIFY is_out
