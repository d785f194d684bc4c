-- Admitted patients in the emergency department.
SELECT count(*) FILTER (is_currently_admitted AND current_department = 'Emergency') AS ed_patients
FROM ${patient_360}
