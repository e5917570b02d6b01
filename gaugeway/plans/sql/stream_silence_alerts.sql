WITH signs AS (
    SELECT DISTINCT sensor, make_timestamp(epoch_us(queued_at)) AS last_seen_at FROM sensor_readings
)
SELECT sensor, last_seen_at, last_seen_at + INTERVAL 3 HOUR AS alert_at,
       lead(last_seen_at) OVER (PARTITION BY sensor ORDER BY last_seen_at) AS back_at
FROM signs
WHERE sensor IS NOT NULL
QUALIFY coalesce(back_at, (SELECT max(last_seen_at) FROM signs)) > alert_at
