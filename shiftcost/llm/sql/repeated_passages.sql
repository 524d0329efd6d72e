WITH docs AS ${document_words},
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT doc_id, place, word, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS n
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT *, n = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS later
    FROM windows
),
marked AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
