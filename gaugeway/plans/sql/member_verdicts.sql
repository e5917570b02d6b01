-- What the members of each payload amount to, as sent and after repairing common device faults.
WITH repaired AS (
    SELECT *,
        CASE WHEN field = 'value' AND json_type = 'string'
                  AND regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
             THEN ['number', text]
             WHEN field = 'timestamp' AND json_type = 'number' AND regexp_full_match(text, '\d{1,10}')
             THEN ['string', strftime(make_timestamp(text::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%SZ')]
             WHEN field = 'timestamp' AND json_type = 'string' AND regexp_matches(text, 'T[\d:.]+$')
             THEN ['string', text || 'Z']
             ELSE [json_type, text] END AS mended
    FROM payload_members
), variants AS (
    SELECT seq, false AS is_repaired, position, field, json_type, text FROM repaired
    UNION ALL
    SELECT seq, true, position, field, mended[1], mended[2] FROM repaired
), matched AS (
    SELECT *, regexp_extract(text,
        '^(\d{4})-(\d\d)-(\d\d)T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?'
        || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zh', 'zm']) AS t
    FROM variants
    WHERE json_type != 'null'
), parsed AS (
    SELECT *, try((make_date(t.y::INT, t.mo::INT, t.d::INT) - DATE '1970-01-01') * 86400
        + t.h::INT * 3600 + t.mi::INT * 60 + t.s::INT
        - if(t.sign = '-', -1, 1) * (('0' || t.zh)::INT * 3600 + ('0' || t.zm)::INT * 60)) AS seconds
    FROM matched
)
SELECT seq, is_repaired,
    CASE WHEN bool_or(field = 'sensor' AND json_type != 'string') THEN 'bad_sensor'
         WHEN bool_or(field = 'value' AND (json_type != 'number'
                      OR isfinite(try_cast(text AS DOUBLE)) IS NOT TRUE)) THEN 'bad_value'
         WHEN bool_or(field = 'timestamp' AND seconds IS NULL) THEN 'bad_timestamp' END AS error,
    arg_max(text, position) FILTER (field = 'sensor') AS sensor,
    try_cast(arg_max(text, position) FILTER (field = 'value') AS DOUBLE) AS value,
    arg_max(seconds, position) FILTER (field = 'timestamp') AS seconds,
    arg_max(rpad(t.fraction, 9, '0')::INT, position) FILTER (field = 'timestamp') AS nanos
FROM parsed
GROUP BY ALL
