-- The distinct readings that have a sensor, a time and a finite value.
SELECT DISTINCT ON (reading_id) reading_id, publisher_id, sensor, value,
       make_timestamp(epoch_us(queued_at)) AS queued_at, make_timestamp(epoch_us(taken_at)) AS taken_at
FROM sensor_readings
WHERE sensor IS NOT NULL AND taken_at IS NOT NULL AND isfinite(value)
