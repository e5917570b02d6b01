WITH numbered AS (
    SELECT o.*, row_number() OVER (
        PARTITION BY o.gateway_id, subscriber_id, o.window_start ORDER BY arrived_at, seq) AS n
    FROM offers o JOIN shed_hub_load USING (seq) WHERE passed
), judged AS (
    SELECT *, count(*) FILTER (n = 257) OVER (
        PARTITION BY gateway_id, subscriber_id ORDER BY arrived_at, seq) AS overflows
    FROM numbered
)
SELECT r.gateway_id, date_trunc('hour', r.arrived_at) AS hour_start,
       count(DISTINCT seq) AS requests,
       count(DISTINCT seq) FILTER (h.passed) AS passed,
       count(DISTINCT seq) FILTER (overflows = 0) AS heard,
       count(n) AS offered,
       count(*) FILTER (overflows = 0) AS delivered,
       count(*) FILTER (overflows = 1 AND n = 257) AS evictions,
       delivered / nullif(offered, 0) AS delivery_rate
FROM requests r JOIN shed_hub_load h USING (seq) LEFT JOIN judged USING (seq)
GROUP BY 1, 2
