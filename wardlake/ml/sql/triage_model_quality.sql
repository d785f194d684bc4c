-- Every prediction with every assessment of its encounter.
SELECT patient_id, predicted_triage_acuity, triage_acuity AS actual_triage_acuity,
       (predicted_triage_acuity = triage_acuity)::INTEGER AS correct
FROM stored_predictions JOIN ${triage_training} t USING (patient_id, encounter_id)
