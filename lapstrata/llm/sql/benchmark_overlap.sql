WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM worded WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start, unnest(list_transform(
        range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' '))) AS phrase
    FROM worded, lengths WHERE NOT is_item OR n = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS word
    FROM stretches d JOIN stretches i USING (phrase) WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
GROUP BY id
