SELECT seq, arrived_at::DATE AS arrival_date, error, payload_hex,
       count(*) OVER (PARTITION BY arrival_date, error) AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight
FROM quarantine_invalid
QUALIFY row_number() OVER (PARTITION BY arrival_date, error ORDER BY sha256(seq::VARCHAR)) <= 20
