-- Every record that has its ids and a time, as often as it was delivered.
SELECT * EXCLUDE (record_id, landed_at)
FROM adt_feed
WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
