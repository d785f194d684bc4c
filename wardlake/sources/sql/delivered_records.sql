-- The envelope of every record of every feed.
SELECT 'triage' AS feed, timezone('UTC', landed_at)::DATE AS landing_date,
       landed_at, record_id, event_id, patient_id, event_ts
FROM triage_feed
UNION ALL
SELECT 'vitals' AS feed, timezone('UTC', landed_at)::DATE AS landing_date,
       landed_at, record_id, event_id, patient_id, event_ts
FROM vitals_feed
UNION ALL
SELECT 'adt' AS feed, timezone('UTC', landed_at)::DATE AS landing_date,
       landed_at, record_id, event_id, patient_id, event_ts
FROM adt_feed
UNION ALL
SELECT 'chief_complaints' AS feed, timezone('UTC', landed_at)::DATE AS landing_date,
       landed_at, record_id, event_id, patient_id, event_ts
FROM complaint_feed
