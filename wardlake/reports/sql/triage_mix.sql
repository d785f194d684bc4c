-- Patients by their latest acuity.
SELECT triage_acuity, count(*) AS patients FROM ${latest_triage} GROUP BY ALL
