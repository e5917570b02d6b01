SELECT seq, r.sensor, r.value, r.seconds, r.nanos,
       concat_ws(',', if(j.sensor IS NULL, 'sensor', NULL), if(j.value IS NULL, 'value', NULL),
                 if(j.seconds IS NULL, 'timestamp', NULL)) AS defaulted
FROM judged_messages j JOIN valid_readings r USING (seq)
