WITH points AS (
    SELECT sensor, taken_at, arg_max(value, reading_id) AS value FROM measurements GROUP BY ALL
), gaps AS (
    SELECT *, lead(taken_at) OVER in_time AS next_at, lead(value) OVER in_time AS next_value
    FROM points
    WINDOW in_time AS (PARTITION BY sensor ORDER BY taken_at)
    QUALIFY next_at <= taken_at + INTERVAL 2 HOUR
), inside AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, taken_at) + INTERVAL 15 MINUTE,
                           next_at, INTERVAL 15 MINUTE)) AS grid_at
    FROM gaps
)
SELECT sensor, taken_at AS grid_at, value, false AS interpolated
FROM points WHERE taken_at = time_bucket(INTERVAL 15 MINUTE, taken_at)
UNION ALL
SELECT sensor, grid_at, value + (next_value - value)
       * ((epoch_us(grid_at) - epoch_us(taken_at)) / (epoch_us(next_at) - epoch_us(taken_at))), true
FROM inside
