SELECT coalesce(sensor, '') AS sensor, count(*) AS readings,
       count(*) FILTER (sensor IS NULL) AS missing_sensor,
       count(*) FILTER (value IS NULL) AS missing_value,
       count(*) FILTER (seconds IS NULL) AS missing_time,
       count(*) FILTER (value = 0) AS true_zero
FROM split_invalid
GROUP BY 1
