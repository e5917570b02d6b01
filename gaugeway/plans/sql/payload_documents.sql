-- Each subscribed message with its payload as a JSON document, null unless strictly well-formed.
WITH texts AS (
    SELECT *, coalesce(try(decode(payload)), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(payload),
            '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|E[1-9A-CEF][89AB]|ED[89]).[89AB].'
            || '|(?:F0[9AB]|F[1-3][89AB]|F48).[89AB].[89AB].|..'),
        lambda unit: if(length(unit) = 2 AND unit >= '80', 'EFBFBD', unit)), '')))) AS text
    FROM messages
    WHERE subscribed
), paired AS (
    SELECT * EXCLUDE (text), if(contains(lower(text), '\ud'), array_to_string(list_transform(
        regexp_extract_all(text, '(?s)\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\.?|[^\\]+'),
        lambda unit: regexp_replace(unit, '^\\u[dD][89a-fA-F][[:xdigit:]]{2}$', '\\ufffd')), ''),
        text) AS text
    FROM texts
)
SELECT * EXCLUDE (text),
       CASE WHEN json_valid(text) AND NOT regexp_matches(
           regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
       THEN text END AS document
FROM paired
