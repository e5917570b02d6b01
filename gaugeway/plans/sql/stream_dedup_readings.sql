SELECT seq, arrived_at, sensor, value, seconds, nanos
FROM valid_readings
QUALIFY (lag(arrived_at) OVER (PARTITION BY sensor, value, seconds, nanos ORDER BY arrived_at, seq)
         >= arrived_at - INTERVAL 10 MINUTE) IS NOT TRUE
