-- Admitted patients per department and acuity.
SELECT coalesce(current_department, 'Unknown') AS department, triage_acuity, count(*) AS patients
FROM ${patient_360}
WHERE is_currently_admitted
GROUP BY ALL
