-- Only the quarantine and the alert list may be empty.
WITH counts AS (
    SELECT * FROM ${layer_row_counts}
    UNION ALL SELECT 'policy_chunks', count(*) FROM ${policy_chunk_upsert}
    UNION ALL SELECT 'triage_predictions', count(*) FROM stored_predictions
)
SELECT *,
       if(row_count > 0 OR asset IN ('triage_quarantine', 'live_alerts'), 'pass', 'fail') AS status
FROM counts
