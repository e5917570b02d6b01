SELECT * EXCLUDE (timeout_s)
FROM sessions_by_timeout
WHERE timeout_s = 60
