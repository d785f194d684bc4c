-- Each event lasts until the next one of its encounter.
SELECT event_id, patient_id, encounter_id, event_ts, event_type, department, bed_id, source,
       event_ts AS start_at,
       lead(event_ts) OVER (
           PARTITION BY patient_id, encounter_id ORDER BY event_ts, event_id) AS end_at
FROM ${silver_adt}
