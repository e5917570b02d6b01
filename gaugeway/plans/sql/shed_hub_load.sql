SELECT seq, gateway_id, window_start,
       row_number() OVER (PARTITION BY gateway_id, window_start ORDER BY arrived_at, seq) <= 1024 AS passed
FROM requests
