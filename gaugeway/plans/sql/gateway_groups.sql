WITH RECURSIVE heard AS (
    SELECT DISTINCT gateway_id, nullif(sensor, '') AS sensor FROM requests
), links AS (
    SELECT DISTINCT a.gateway_id AS here, b.gateway_id AS there FROM heard a JOIN heard b USING (sensor)
), reach (gateway_id, other) AS (
    SELECT gateway_id, gateway_id FROM heard
    UNION
    SELECT gateway_id, there FROM reach JOIN links ON here = other
)
SELECT reach.gateway_id, min(other) AS group_id,
       count(DISTINCT other) AS gateways, count(DISTINCT sensor) AS sensors
FROM reach JOIN heard ON heard.gateway_id = other
GROUP BY ALL
