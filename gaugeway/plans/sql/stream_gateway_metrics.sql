SELECT gateway_id, date_trunc('minute', arrived_at) - to_minutes(back) AS window_start,
       count(*) AS requests, count(*) / 300 AS per_second, count(lag_us) AS timed,
       count(*) FILTER (lag_us > 1000000) AS slow, max(lag_us) AS max_lag_us
FROM (SELECT *, unnest(range(5)) AS back FROM requests)
GROUP BY 1, 2
