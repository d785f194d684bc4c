-- The newest accepted triage of each patient.
SELECT *
FROM ${silver_triage}
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_ts DESC, event_id DESC) = 1
