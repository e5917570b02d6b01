WITH steps AS (
    SELECT *, processed - lag(processed) OVER in_run AS more_processed,
           dropped - lag(dropped) OVER in_run AS more_dropped,
           (more_processed >= 0 AND more_dropped >= 0) IS NOT TRUE AS is_reset
    FROM log_entries
    WHERE used IS NOT NULL
    WINDOW in_run AS (PARTITION BY ingestor_id, run ORDER BY logged_at, log_id)
)
SELECT ingestor_id, date_trunc('hour', logged_at) AS hour_start, count(*) AS status_lines,
       count(*) FILTER (is_reset) AS resets,
       sum(if(is_reset, processed, more_processed))::BIGINT AS processed,
       sum(if(is_reset, dropped, more_dropped))::BIGINT AS dropped,
       max(used) AS max_used
FROM steps
GROUP BY 1, 2
