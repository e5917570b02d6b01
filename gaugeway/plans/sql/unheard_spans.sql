WITH judged AS (
    SELECT *, seq IN (SELECT seq FROM offers) AS heard FROM requests
), numbered AS (
    SELECT *, count(*) FILTER (heard) OVER (PARTITION BY gateway_id ORDER BY arrived_at, seq) AS span
    FROM judged
)
SELECT gateway_id, first(seq ORDER BY arrived_at, seq) AS first_seq, min(arrived_at) AS first_at,
       last(seq ORDER BY arrived_at, seq) AS last_seq, max(arrived_at) AS last_at, count(*) AS requests
FROM numbered
WHERE NOT heard
GROUP BY gateway_id, span
