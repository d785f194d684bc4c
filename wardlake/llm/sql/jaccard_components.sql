-- Components of the documents whose four-word shingles have a Jaccard similarity of 0.85 or more.
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(list_transform(
    generate_series(1, greatest(len(words) - 3, 1)),
    lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
  FROM split WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
  SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS overlap
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
  SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * overlap >= 85 * (x.n_shingles + y.n_shingles - overlap)
), reachable(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reachable JOIN sizes USING (doc_id)
GROUP BY ALL
