SELECT r.reading_id, r.sensor, r.taken_at, r.value, count(*) AS history, avg(h.value) AS history_mean,
       (r.value - avg(h.value)) / stddev_samp(h.value) AS z_score
FROM measurements r JOIN measurements h
  ON h.sensor = r.sensor AND h.taken_at >= r.taken_at - INTERVAL 24 HOUR AND h.taken_at < r.taken_at
GROUP BY r.reading_id, r.sensor, r.taken_at, r.value
HAVING history >= 12 AND min(h.value) < max(h.value) AND abs(z_score) > 4
