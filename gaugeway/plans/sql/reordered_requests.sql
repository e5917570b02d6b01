WITH setbacks AS (
    SELECT sensor, max(taken_us) OVER (PARTITION BY sensor ORDER BY arrived_at, seq) - taken_us AS setback
    FROM requests
    WHERE lag_us >= -86400000000
)
SELECT sensor, count(*) AS requests, count(*) FILTER (setback > 0) AS reordered,
       max(setback) AS max_setback_us
FROM setbacks
GROUP BY sensor
