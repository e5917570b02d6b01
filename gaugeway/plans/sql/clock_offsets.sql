WITH RECURSIVE polish AS (
    SELECT 0 AS step, ingestor_id, sensor, quantile_disc(lag_us, 0.5) AS lag_us,
           0::BIGINT AS delay_us, 0::BIGINT AS offset_us
    FROM requests
    WHERE lag_us IS NOT NULL AND ingestor_id IS NOT NULL AND sensor != ''
    GROUP BY ingestor_id, sensor
    UNION ALL
    SELECT step + 1, ingestor_id, sensor, lag_us, new_delay,
           quantile_disc(lag_us - new_delay, 0.5) OVER (PARTITION BY sensor)
    FROM (SELECT *, quantile_disc(lag_us - offset_us, 0.5) OVER (PARTITION BY ingestor_id) AS new_delay
          FROM polish WHERE step < 5)
)
SELECT * EXCLUDE (step), lag_us - delay_us - offset_us AS residual_us
FROM polish
WHERE step = 5
