SELECT s.gateway_id, subscriber_id,
       (row_number() OVER (PARTITION BY s.gateway_id, subscriber_id
                           ORDER BY arrived_at DESC, seq DESC))::INT AS recency,
       seq, sensor, epoch_us(start_at) - epoch_us(arrived_at) AS age_us
FROM subscriber_sessions s JOIN requests r ON r.gateway_id = s.gateway_id AND arrived_at < start_at
QUALIFY recency <= 10
