-- Each subscriber's session under several heartbeat timeouts, where 0 means none.
WITH starts AS (
    SELECT gateway_id, subscriber_id, min(action_at) AS start_at
    FROM actions WHERE action = 'register' GROUP BY ALL
), later AS (
    SELECT * FROM actions JOIN starts USING (gateway_id, subscriber_id) WHERE action_at >= start_at
), beats AS (
    SELECT *, lead(action_at) OVER (PARTITION BY gateway_id, subscriber_id ORDER BY action_at) AS next_at
    FROM later WHERE action = 'pong' OR (action = 'register' AND action_at = start_at)
), deadlines AS (
    SELECT gateway_id, subscriber_id, start_at, timeout_s,
           min(action_at + to_seconds(timeout_s)) FILTER (timeout_s > 0
               AND (next_at IS NULL OR next_at >= action_at + to_seconds(timeout_s))) AS deadline
    FROM (SELECT *, unnest([0, 30, 60, 120]) AS timeout_s FROM beats)
    GROUP BY ALL
), exits AS (
    SELECT gateway_id, subscriber_id, min(action_at) AS left_at
    FROM later WHERE action = 'unregister' GROUP BY ALL
)
SELECT gateway_id, subscriber_id, timeout_s, start_at, least(left_at, deadline) AS end_at,
       CASE WHEN end_at = left_at THEN 'unregister' WHEN end_at = deadline THEN 'timeout' END AS end_reason
FROM deadlines LEFT JOIN exits USING (gateway_id, subscriber_id)
