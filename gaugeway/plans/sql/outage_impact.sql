WITH marked AS (
    SELECT *, (max(up_at) OVER (PARTITION BY ingestor_id ORDER BY down_at, outage_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= down_at) IS NOT TRUE AS opens
    FROM outage_spans
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ingestor_id ORDER BY down_at, outage_id) AS n
    FROM marked
), incidents AS (
    SELECT ingestor_id, min(down_at) AS down_at, max(up_at) AS up_at, count(*) AS outages
    FROM numbered GROUP BY ingestor_id, n
)
SELECT i.ingestor_id, down_at, nullif(up_at, TIMESTAMP 'infinity') AS up_at, outages,
       count(seq) AS readings, count(DISTINCT sensor) AS sensors
FROM incidents i LEFT JOIN valid_readings r
  ON r.ingestor_id = i.ingestor_id AND down_at <= arrived_at AND arrived_at < up_at
GROUP BY ALL
