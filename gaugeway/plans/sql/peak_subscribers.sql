WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', start_at), end_at, INTERVAL 1 HOUR)) AS hour_start
    FROM subscriber_sessions WHERE start_at < end_at
), pieces AS (
    SELECT gateway_id, subscriber_id, hour_start, greatest(start_at, hour_start) AS since,
           least(end_at, hour_start + INTERVAL 1 HOUR) AS until
    FROM hours
), crowds AS (
    SELECT p.*, count(*) AS connected
    FROM pieces p JOIN pieces other USING (gateway_id, hour_start)
    WHERE other.since <= p.since AND p.since < other.until
    GROUP BY ALL
)
SELECT gateway_id, hour_start, count(*) AS sessions, max(connected) AS peak,
       first(since ORDER BY connected DESC, since) AS peak_at,
       sum(epoch_us(until) - epoch_us(since))::BIGINT AS connected_us
FROM crowds
GROUP BY ALL
