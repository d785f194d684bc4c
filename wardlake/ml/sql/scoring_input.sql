-- Unscored current encounters, with the features of those assessed exactly once.
WITH training AS ${triage_training},
unscored AS (
    SELECT patient_id, encounter_id,
           (SELECT count(*) FROM training t
            WHERE t.patient_id = p.patient_id AND t.encounter_id = p.encounter_id) AS feature_rows
    FROM ${latest_triage} p ANTI JOIN stored_predictions USING (patient_id, encounter_id)
)
SELECT u.*, feature_rows = 1 AS scorable,
       t.* EXCLUDE (patient_id, encounter_id, triage_acuity, source)
FROM unscored u
LEFT JOIN training t
       ON t.patient_id = u.patient_id AND t.encounter_id = u.encounter_id AND feature_rows = 1
