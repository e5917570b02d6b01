SELECT ingestor_id, max(window_start) AS window_start, arg_max(processed, window_start) AS used,
       sum(processed)::BIGINT AS processed, sum(dropped)::BIGINT AS dropped,
       count(*) FILTER (dropped > 0) AS overloaded_windows
FROM window_loads
GROUP BY ingestor_id
