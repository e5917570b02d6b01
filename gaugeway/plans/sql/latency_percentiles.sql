WITH days AS (
    SELECT gateway_id, arrived_at::DATE AS arrival_date, count(lag_us) AS timed,
           count(*) - count(lag_us) AS untimed, count(*) FILTER (lag_us < 0) AS ahead,
           list(lag_us ORDER BY lag_us) FILTER (lag_us IS NOT NULL) AS lags
    FROM requests GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[(50 * timed + 99) // 100] AS p50_us,
       lags[(95 * timed + 99) // 100] AS p95_us, lags[(99 * timed + 99) // 100] AS p99_us,
       lags[timed] AS max_us
FROM days
