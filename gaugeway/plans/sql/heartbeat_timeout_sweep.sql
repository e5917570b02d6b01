SELECT s.gateway_id, timeout_s, count(DISTINCT subscriber_id) AS sessions,
       count(DISTINCT subscriber_id) FILTER (end_reason = 'timeout') AS timed_out,
       count(DISTINCT subscriber_id) FILTER (end_at IS NULL) AS still_open,
       count(seq) AS offered
FROM sessions_by_timeout s LEFT JOIN requests r
  ON r.gateway_id = s.gateway_id AND start_at <= arrived_at
 AND arrived_at < coalesce(end_at, TIMESTAMP 'infinity')
GROUP BY ALL
