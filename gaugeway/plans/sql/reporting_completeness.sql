WITH times AS (
    SELECT DISTINCT sensor, epoch_us(taken_at) AS t
    FROM sensor_readings
    WHERE sensor IS NOT NULL AND abs(epoch_us(taken_at) - epoch_us(queued_at)) <= 7 * 86400000000
),
gaps AS (SELECT sensor, t - lag(t) OVER (PARTITION BY sensor ORDER BY t) AS gap FROM times),
intervals AS (
    SELECT sensor, list(gap ORDER BY gap)[(count(gap) + 1) // 2] AS interval_us
    FROM gaps GROUP BY sensor
)
SELECT sensor, count(*) AS reports, interval_us,
       sum(greatest(floor(gap / interval_us + 0.5) - 1, 0)) FILTER (gap IS NOT NULL)::BIGINT AS missed,
       reports / (reports + missed) AS completeness
FROM gaps JOIN intervals USING (sensor)
GROUP BY sensor, interval_us
