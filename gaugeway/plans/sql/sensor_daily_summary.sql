WITH weighted AS (
    SELECT *, taken_at::DATE AS taken_date,
           epoch_us(coalesce(
               lead(taken_at) OVER (PARTITION BY sensor, taken_date ORDER BY taken_at, reading_id),
               taken_date + INTERVAL 1 DAY)) - epoch_us(taken_at) AS weight
    FROM measurements
)
SELECT sensor, taken_date, count(*) AS readings,
       first(value ORDER BY taken_at, reading_id) AS open_value,
       last(value ORDER BY taken_at, reading_id) AS close_value,
       median(value) AS median_value, stddev_samp(value) AS stddev_value,
       sum(value * weight) / sum(weight) AS weighted_mean
FROM weighted
GROUP BY ALL
