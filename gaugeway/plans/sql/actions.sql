-- The distinct rows of the connection log.
SELECT DISTINCT gateway_id, subscriber_id, make_timestamp(epoch_us(action_at)) AS action_at, action
FROM subscriber_actions
