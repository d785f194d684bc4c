-- Keys that are repeated, partly null or wrongly labelled.
SELECT patient_id, encounter_id, count(*) AS row_count,
       count(*) FILTER ((predicted_triage_acuity BETWEEN 1 AND 5) IS NOT TRUE) AS invalid_labels,
       patient_id IS NULL OR encounter_id IS NULL AS null_key
FROM stored_predictions
GROUP BY patient_id, encounter_id
HAVING row_count > 1 OR invalid_labels > 0 OR null_key
