SELECT doc_id, min(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
       doc_id = min(doc_id) OVER alike AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents)
WINDOW alike AS (PARTITION BY normal)
