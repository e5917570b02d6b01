WITH split AS (
    SELECT *, (epoch_us(taken_at) % 1000000 + 1000000) % 1000000 AS micros FROM sensor_readings
)
SELECT reading_id, coalesce(sensor, '') AS sensor, coalesce(value, 0) AS value,
       coalesce((epoch_us(taken_at) - micros) // 1000000, -62135596800) AS seconds,
       CASE WHEN taken_at IS NULL THEN 0
            WHEN nanos BETWEEN 0 AND 999999999 THEN nanos
            ELSE micros * 1000 END::INT AS nanos
FROM split
