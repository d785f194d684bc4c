-- Raw triage records with the first reason to reject them.
SELECT *,
       CASE WHEN event_id IS NULL THEN 'missing_event_id'
            WHEN patient_id IS NULL THEN 'missing_patient_id'
            WHEN event_ts IS NULL THEN 'missing_event_ts'
            WHEN triage_acuity IS NULL THEN 'missing_triage_acuity'
            WHEN triage_acuity NOT BETWEEN 1 AND 5 THEN 'invalid_triage_acuity'
            WHEN age IS NULL THEN 'missing_age'
            WHEN age NOT BETWEEN 0 AND 120 THEN 'invalid_age'
       END AS rejection_reason
FROM triage_feed
WHERE rejection_reason IS NOT NULL
