SELECT seq, j.error, r.sensor, r.value, r.seconds, r.nanos
FROM judged_messages j LEFT JOIN valid_readings r USING (seq)
