-- The chunks of every edition of every policy.
WITH pieces AS (
    SELECT published_on, document_id, title, source,
           generate_subscripts(string_split(body, '.'), 1) AS place,
           regexp_replace(
               unnest(string_split(body, '.')), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
           ) AS piece
    FROM (SELECT DISTINCT * FROM policy_documents)
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY document_id, published_on ORDER BY place) + 1) // 2
               AS chunk_no
    FROM pieces
    WHERE piece <> ''
)
SELECT published_on, printf('%s-C%02d', document_id, chunk_no) AS chunk_id, document_id, title,
       string_agg(piece, '. ' ORDER BY place) || '.' AS text, source
FROM numbered
GROUP BY published_on, document_id, chunk_no, title, source
