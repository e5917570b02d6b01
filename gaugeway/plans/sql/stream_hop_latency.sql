SELECT r.seq AS request_seq, r.gateway_id, m.seq AS message_seq,
       epoch_us(r.arrived_at) - epoch_us(m.arrived_at) AS hop_us
FROM requests r LEFT JOIN valid_readings m
  ON m.ingestor_id = r.ingestor_id AND m.sensor = r.sensor AND m.value = r.value
 AND m.seconds = r.seconds AND m.nanos = r.nanos
 AND m.arrived_at BETWEEN r.arrived_at - INTERVAL 10 SECOND AND r.arrived_at
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY m.arrived_at DESC, m.seq DESC) = 1
