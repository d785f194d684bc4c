-- Compares every two stays in a bed.
WITH stays AS (
    SELECT * FROM ${patient_location_history} WHERE event_type <> 'A03_DISCHARGE'
)
SELECT a.bed_id, a.event_id AS event_id_a, b.event_id AS event_id_b,
       a.patient_id AS patient_id_a, b.patient_id AS patient_id_b,
       greatest(a.start_at, b.start_at) AS overlap_start, least(a.end_at, b.end_at) AS overlap_end
FROM stays a JOIN stays b ON a.bed_id = b.bed_id AND a.event_id < b.event_id
WHERE (b.end_at IS NULL OR a.start_at < b.end_at) AND (a.end_at IS NULL OR b.start_at < a.end_at)
