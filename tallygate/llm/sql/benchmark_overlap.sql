-- What plans.benchmark_overlap returns, in DuckDB SQL: every window compared as a whole.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE row_no IS NULL AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT row_no, item_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda i: array_to_string(words[i : i + width - 1], ' '))) AS phrase
    FROM split JOIN widths ON row_no IS NOT NULL OR width = least(len(words), 10)
), hits AS (
    SELECT own.row_no, item.item_id, unnest(range(own.place, own.place + own.width)) AS place
    FROM windows own JOIN (SELECT DISTINCT item_id, phrase FROM windows WHERE row_no IS NULL) item
    USING (phrase)
), totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (row_no)
WHERE row_no IS NOT NULL
