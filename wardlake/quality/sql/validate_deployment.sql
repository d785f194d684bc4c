-- The violations of each check.
WITH patients AS ${patient_360},
checks(check_name, violations) AS (
    SELECT 'empty_assets', count(*) FROM ${asset_row_counts} WHERE status = 'fail'
    UNION ALL
    SELECT 'invalid_acuity', count(*) FROM ${silver_triage}
    WHERE (triage_acuity BETWEEN 1 AND 5) IS NOT TRUE
    UNION ALL
    SELECT 'patient_grain', count(*) - count(DISTINCT patient_id) FROM patients
    UNION ALL
    SELECT 'invalid_predictions', count(*) FROM stored_predictions
    WHERE (predicted_triage_acuity BETWEEN 1 AND 5) IS NOT TRUE
    UNION ALL
    SELECT 'repeated_prediction_keys', count(*) FROM ${check_prediction_grain} WHERE row_count > 1
    UNION ALL
    SELECT 'null_prediction_keys', count(*) FROM stored_predictions
    WHERE patient_id IS NULL OR encounter_id IS NULL
    UNION ALL
    SELECT 'uncovered_encounters', count(*)
    FROM patients ANTI JOIN stored_predictions USING (patient_id, encounter_id)
    UNION ALL
    SELECT 'shared_beds', count(*) FROM ${bed_conflicts}
    UNION ALL
    SELECT 'stale_snapshot', (count(*) <> 1)::INT FROM ${hospital_command_center}
    WHERE epoch(TIMESTAMPTZ '2026-03-16 06:00:00+00' - snapshot_ts) / 3600 BETWEEN -1 AND 36
)
SELECT *, CASE WHEN violations = 0 THEN 'pass' WHEN check_name = 'shared_beds' THEN 'warn'
               ELSE 'fail' END AS status
FROM checks
