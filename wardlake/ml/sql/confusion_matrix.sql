-- Matched predictions per version, actual and predicted acuity.
SELECT model_version, triage_acuity AS truth, predicted_triage_acuity AS prediction,
       count(*) AS cases
FROM stored_predictions JOIN ${triage_training} t USING (patient_id, encounter_id)
GROUP BY ALL
