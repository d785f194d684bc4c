-- The open version of each encounter.
SELECT patient_id, encounter_id, department, bed_id, event_type, event_ts
FROM ${patient_location_history}
WHERE end_at IS NULL
