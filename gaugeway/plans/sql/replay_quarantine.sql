SELECT seq, j.error AS first_error, coalesce(v.sensor, '') AS sensor, coalesce(v.value, 0) AS value,
       coalesce(v.seconds, -62135596800) AS seconds, coalesce(v.nanos, 0) AS nanos
FROM judged_messages j JOIN member_verdicts v USING (seq)
WHERE j.error IN ('bad_value', 'bad_timestamp') AND v.is_repaired AND v.error IS NULL
