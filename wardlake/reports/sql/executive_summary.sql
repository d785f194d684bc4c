-- The mean is taken to two decimals in whole numbers, so that a half goes up exactly.
SELECT count(*) AS patient_360_rows,
       sum(is_currently_admitted::INT)::BIGINT AS active_patients,
       sum(((is_currently_admitted AND current_department = 'ICU') IS TRUE)::INT)::BIGINT
           AS icu_patients,
       ((200 * sum(triage_acuity) FILTER (is_currently_admitted) + active_patients)
           // nullif(2 * active_patients, 0)) / 100 AS avg_active_triage_acuity
FROM ${patient_360}
