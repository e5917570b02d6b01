WITH patterns AS (
    SELECT *, string_split(topic_filter, '/') AS wanted
    FROM topic_filters
    WHERE topic_filter != '' AND list_bool_and(list_transform(wanted, lambda level, i:
        level = '+' OR (level = '#' AND i = len(wanted)) OR NOT regexp_matches(level, '[+#]')))
), topics AS (
    SELECT DISTINCT topic, string_split(topic, '/') AS levels FROM messages
), matches AS (
    SELECT filter_id, consumer, topic
    FROM patterns JOIN topics
      ON if(wanted[-1] = '#', len(levels) >= len(wanted) - 1, len(levels) = len(wanted))
     AND list_bool_and(list_transform(wanted, lambda level, i: level IN ('+', '#') OR level = levels[i]))
     AND NOT (wanted[1] IN ('+', '#') AND starts_with(topic, '$'))
)
SELECT filter_id, seq, consumer, topic
FROM messages JOIN matches USING (topic)
