WITH numbered AS (
    SELECT *, epoch_us(window_start) // 5000000
              - row_number() OVER (PARTITION BY ingestor_id ORDER BY window_start) AS episode
    FROM window_loads WHERE dropped > 0
), episodes AS (
    SELECT ingestor_id, min(window_start) AS start_at, max(window_start) + INTERVAL 5 SECOND AS end_at,
           sum(processed)::BIGINT AS processed, sum(dropped)::BIGINT AS dropped
    FROM numbered GROUP BY ingestor_id, episode
)
SELECT e.*, sensor AS top_sensor, count(*) AS top_readings
FROM episodes e JOIN valid_readings r
  ON r.ingestor_id = e.ingestor_id AND r.arrived_at >= start_at AND r.arrived_at < end_at
GROUP BY e.ingestor_id, start_at, end_at, processed, dropped, sensor
QUALIFY row_number() OVER (PARTITION BY e.ingestor_id, start_at ORDER BY count(*) DESC, sensor) = 1
