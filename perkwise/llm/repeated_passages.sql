-- Texts are spelled in hex, two digits to a byte.
WITH bytes AS (
    SELECT doc_id, unnest(range(len(pairs))) AS place, unnest(pairs) AS byte
    FROM (SELECT doc_id, regexp_extract_all(hex(text), '..') AS pairs FROM documents)
), windows AS (
    SELECT *,
        string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING) ahead
    FROM bytes
), repeats AS (
    SELECT doc_id, place, byte, length(ahead) = 100 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
