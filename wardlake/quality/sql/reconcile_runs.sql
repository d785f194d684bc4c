-- Tests every row's patient id against every run's prefix.
WITH held(asset, patient_id) AS (
    SELECT 'bronze_triage', patient_id FROM ${bronze_triage}
    UNION ALL SELECT 'bronze_vitals', patient_id FROM ${bronze_vitals}
    UNION ALL SELECT 'bronze_adt', patient_id FROM ${bronze_adt}
    UNION ALL SELECT 'bronze_chief_complaints', patient_id FROM ${bronze_chief_complaints}
    UNION ALL SELECT 'silver_triage', patient_id FROM ${silver_triage}
    UNION ALL SELECT 'silver_vitals', patient_id FROM ${silver_vitals}
    UNION ALL SELECT 'silver_adt', patient_id FROM ${silver_adt}
    UNION ALL SELECT 'silver_chief_complaints', patient_id FROM ${silver_chief_complaints}
    UNION ALL SELECT 'patient_360', patient_id FROM ${patient_360}
    UNION ALL SELECT 'triage_predictions', patient_id FROM stored_predictions
), declared AS (
    SELECT run_id, num_patients::BIGINT AS expected_patients, unnest(map_entries(MAP {
               'bronze_triage': row_counts.triage,
               'bronze_vitals': row_counts.vitals,
               'bronze_adt': row_counts.adt,
               'bronze_chief_complaints': row_counts.chief_complaints,
               'silver_triage': row_counts.triage,
               'silver_vitals': row_counts.vitals,
               'silver_adt': row_counts.adt,
               'silver_chief_complaints': row_counts.chief_complaints,
               'patient_360': num_patients,
               'triage_predictions': num_patients})) AS entry
    FROM run_manifests
)
SELECT run_id, entry.key AS asset, entry.value AS expected_rows,
       count(patient_id) AS observed_rows, expected_patients,
       count(DISTINCT patient_id) AS observed_patients,
       if(observed_rows = expected_rows AND observed_patients = expected_patients, 'pass', 'fail')
           AS status
FROM declared
LEFT JOIN held ON held.asset = entry.key AND starts_with(patient_id, 'P' || run_id || '-')
GROUP BY run_id, entry, expected_patients
