-- Each edition of a chunk against the edition before.
WITH editions AS (
    SELECT *, struct_pack(title, text, source) AS later,
           lag(struct_pack(title, text, source)) OVER (
               PARTITION BY chunk_id ORDER BY published_on) AS earlier
    FROM ${policy_chunk_editions}
    QUALIFY earlier IS DISTINCT FROM later
)
SELECT published_on, if(earlier IS NULL, 'insert', 'update_postimage') AS change_type,
       chunk_id, document_id, title, text, source
FROM editions
UNION ALL
SELECT published_on, 'update_preimage',
       chunk_id, document_id, earlier.title, earlier.text, earlier.source
FROM editions
WHERE earlier IS NOT NULL
