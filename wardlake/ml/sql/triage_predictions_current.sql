-- Predictions for current encounters with the latest assessment.
SELECT patient_id, encounter_id, predicted_triage_acuity, triage_acuity AS actual_triage_acuity,
       (predicted_triage_acuity = triage_acuity)::INTEGER AS correct
FROM stored_predictions JOIN ${latest_triage} t USING (patient_id, encounter_id)
