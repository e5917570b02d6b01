SELECT gateway_id, subscriber_id, start_at,
       if(has_ended, end_at, NULL) AS end_at, if(has_ended, end_reason, 'open') AS state
FROM (SELECT *, end_at <= (SELECT max(action_at) FROM actions) AS has_ended FROM subscriber_sessions)
