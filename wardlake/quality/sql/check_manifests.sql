-- The first fault of each run.
WITH runs AS (
    SELECT *, m.run_id AS manifest_id, j.run_id AS logged_id,
           [row_counts.triage, row_counts.vitals, row_counts.adt, row_counts.chief_complaints]
               AS counts
    FROM run_manifests m FULL JOIN (SELECT DISTINCT * FROM job_runs) j USING (run_id)
)
SELECT run_id, expected_patients, num_patients,
       CASE WHEN manifest_id IS NULL THEN 'missing_manifest'
            WHEN logged_id IS NULL THEN 'unknown_run'
            WHEN (num_patients = expected_patients) IS NOT TRUE THEN 'patient_mismatch'
            WHEN row_counts IS NULL THEN 'missing_counts'
            WHEN list_count(counts) < 4 OR list_min(counts) < num_patients THEN 'invalid_count'
            WHEN row_counts.triage <> num_patients OR row_counts.chief_complaints <> num_patients
                THEN 'not_one_per_patient'
            ELSE 'ok'
       END AS verdict
FROM runs
WHERE manifest_id IS NOT NULL OR expected_patients IS NOT NULL
