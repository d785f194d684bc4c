-- The labelled rows with their patient's number between 0 and 1.
SELECT event_id, patient_id, encounter_id, triage_acuity,
       ('0x' || left(md5('42:' || patient_id), 8))::BIGINT / 4294967296 AS draw
FROM ${silver_triage}
WHERE encounter_id IS NOT NULL
