WITH worded AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
lengths AS (SELECT DISTINCT least(len(words), 13) AS n FROM worded WHERE is_item AND len(words) > 0),
positions AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS start
    FROM worded
),
onward AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY start
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM positions
),
phrases AS (
    SELECT is_item, id, start, n, array_to_string(ahead[:n], ' ') AS phrase
    FROM onward JOIN lengths ON n <= len(ahead) AND (NOT is_item OR n = least(n_words, 13))
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.n)) AS hit
    FROM phrases doc JOIN phrases item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
),
totals AS (
    SELECT id, count(DISTINCT hit) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item
