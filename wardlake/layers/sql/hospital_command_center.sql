-- Key figures over the admitted patients.
SELECT sum(is_currently_admitted::INT)::BIGINT AS active_patients,
       sum((is_currently_admitted AND current_department = 'Emergency')::INT)::BIGINT
           AS ed_patients,
       sum((is_currently_admitted AND current_department = 'ICU')::INT)::BIGINT AS icu_patients,
       sum((is_currently_admitted AND latest_operational_alert_flag)::INT)::BIGINT
           AS operational_alert_patients,
       avg(triage_acuity) FILTER (is_currently_admitted) AS avg_triage_acuity_active,
       TIMESTAMPTZ '2026-03-16 06:00:00+00' AS snapshot_ts
FROM ${patient_360}
