-- Texts are handled in hexadecimal, with two digits to a byte.
WITH texts AS (
    SELECT doc_id, encode(hex(encode(coalesce(text, '')))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
),
strings AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place,
           unnest([digits[2 * i + 1:2 * i + 200] FOR i IN range(n_bytes)]) AS string
    FROM texts
),
starts AS (
    SELECT doc_id, place, decode(string[1:2]) AS byte,
           octet_length(string) = 200 AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS repeats
    FROM strings
),
bytes AS (
    SELECT doc_id, place, byte,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
    FROM starts
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM bytes
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
