-- The loads are cut by time, so each encounter ends up with its earliest prediction overall.
SELECT *, if(scored_at < TIMESTAMPTZ '2026-03-10 00:00:00+00', 1, 2) AS load_no
FROM stored_predictions
WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id, encounter_id
    ORDER BY scored_at, model_version, predicted_triage_acuity NULLS LAST) = 1
