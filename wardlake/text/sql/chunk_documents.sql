-- One row per sentence, numbered and then paired.
WITH pieces AS (
    SELECT doc_id, source,
           generate_subscripts(string_split(text, '.'), 1) AS place,
           regexp_replace(
               unnest(string_split(text, '.')), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
           ) AS piece
    FROM documents
), numbered AS (
    SELECT *, ((row_number() OVER (PARTITION BY doc_id ORDER BY place) + 1) // 2)::INT AS chunk_no
    FROM pieces
    WHERE piece <> ''
)
SELECT printf('%d-C%02d', doc_id, chunk_no) AS chunk_id, doc_id, chunk_no,
       string_agg(piece, '. ' ORDER BY place) || '.' AS text, source
FROM numbered
GROUP BY doc_id, chunk_no, source
