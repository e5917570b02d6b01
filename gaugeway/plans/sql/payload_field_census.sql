SELECT arrived_at::DATE AS arrival_date, name AS member_name, json_type,
       count(DISTINCT seq) AS messages,
       min(arrival_date) OVER (PARTITION BY name, json_type) AS first_seen,
       field IN ('sensor', 'value', 'timestamp') AS known
FROM payload_members
GROUP BY arrival_date, name, json_type, field
