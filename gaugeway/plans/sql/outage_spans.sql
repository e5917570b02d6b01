-- The distinct outages that cover some time. One that never ends lasts until infinity.
SELECT DISTINCT outage_id, ingestor_id, reason, make_timestamp(epoch_us(down_at)) AS down_at,
       coalesce(make_timestamp(epoch_us(up_at)), TIMESTAMP 'infinity') AS up_at
FROM link_outages
WHERE up_at IS NULL OR up_at > down_at
