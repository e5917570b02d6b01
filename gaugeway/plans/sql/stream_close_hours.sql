WITH judged AS (
    SELECT *, date_trunc('hour', taken_at) AS hour_start,
           if(queued_at < hour_start + INTERVAL 90 MINUTE, value, NULL) AS counted
    FROM measurements
)
SELECT sensor, hour_start, count(counted) AS on_time, count(*) - count(counted) AS late,
       avg(counted) AS mean_value, min(counted) AS min_value, max(counted) AS max_value
FROM judged
GROUP BY ALL
