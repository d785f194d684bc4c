-- Rejected records that reached bronze.
SELECT * EXCLUDE (record_id, landed_at)
FROM ${rejected_triage_records}
WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
