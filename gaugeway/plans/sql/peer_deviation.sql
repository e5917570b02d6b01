WITH means AS (
    SELECT publisher_id, sensor, date_trunc('hour', taken_at) AS hour_start, avg(value) AS mean
    FROM measurements GROUP BY ALL
),
compared AS (
    SELECT a.publisher_id, a.sensor, avg(b.mean) AS peer, if(peer IS NULL, NULL, a.mean) AS own
    FROM means a LEFT JOIN means b
      ON a.publisher_id = b.publisher_id AND a.hour_start = b.hour_start AND a.sensor != b.sensor
    GROUP BY a.publisher_id, a.sensor, a.hour_start, a.mean
)
SELECT publisher_id, sensor, count(peer) AS hours, avg(own - peer) AS bias,
       stddev_samp(own - peer) AS scatter,
       CASE WHEN count(peer) >= 24 AND least(max(own) - min(own), max(peer) - min(peer)) >= 1e-9
            THEN corr(own, peer) END AS correlation
FROM compared
GROUP BY publisher_id, sensor
