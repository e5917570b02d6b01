-- The recorded requests with zero values filled, and their lag where they have a usable time.
SELECT seq, make_timestamp(epoch_us(g.arrived_at)) AS arrived_at, gateway_id, ingestor_id,
       time_bucket(INTERVAL 5 SECOND, make_timestamp(epoch_us(g.arrived_at))) AS window_start,
       coalesce(sensor, '') AS sensor, coalesce(value, 0) AS value,
       CASE WHEN taken IS NOT NULL THEN coalesce(taken.seconds, 0) END AS seconds,
       CASE WHEN taken IS NOT NULL THEN coalesce(taken.nanos, 0) END AS nanos,
       CASE WHEN taken.seconds BETWEEN 1 AND 253402300799
            THEN taken.seconds * 1000000 + floor(coalesce(taken.nanos, 0) / 1000)::BIGINT
       END AS taken_us,
       epoch_us(g.arrived_at) - taken_us AS lag_us
FROM gateway_requests g
