-- The distinct log rows, numbered by run, with the counters of those that are status lines.
SELECT log_id, ingestor_id, make_timestamp(epoch_us(logged_at)) AS logged_at, entry,
       count(*) FILTER (starts_with(entry, 'START'))
           OVER (PARTITION BY ingestor_id ORDER BY logged_at, log_id) AS run,
       regexp_extract(entry,
           '^QUEUE (\d{1,12})/\d{1,12} \(\d+\.\d%\) processed=(\d{1,12}) dropped=(\d{1,12})$',
           ['u', 'n', 'd']) AS status,
       try_cast(status['u'] AS BIGINT) AS used,
       try_cast(status['n'] AS BIGINT) AS processed,
       try_cast(status['d'] AS BIGINT) AS dropped
FROM (SELECT DISTINCT * FROM service_logs)
