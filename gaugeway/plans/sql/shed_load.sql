SELECT seq, ingestor_id, window_start, admitted
FROM queued_readings
