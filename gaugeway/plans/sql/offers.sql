-- Each request paired with the sessions that were connected to its gateway when it arrived.
SELECT s.gateway_id, s.subscriber_id, r.seq, r.arrived_at, r.window_start
FROM subscriber_sessions s JOIN requests r
  ON r.gateway_id = s.gateway_id AND s.start_at <= r.arrived_at AND r.arrived_at < s.end_at
