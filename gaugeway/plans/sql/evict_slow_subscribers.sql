WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY gateway_id, subscriber_id ORDER BY arrived_at, seq) AS n,
        row_number() OVER (PARTITION BY gateway_id, subscriber_id, window_start
                           ORDER BY arrived_at, seq) = 257 AS overflows
    FROM offers
)
SELECT gateway_id, subscriber_id, count(n) AS offered,
       coalesce(min(n) FILTER (overflows) - 1, offered) AS delivered,
       offered - delivered AS lost,
       arg_min(seq, n) FILTER (overflows) AS evicted_seq,
       arg_min(arrived_at, n) FILTER (overflows) AS evicted_at
FROM subscriber_sessions LEFT JOIN numbered USING (gateway_id, subscriber_id)
GROUP BY gateway_id, subscriber_id
