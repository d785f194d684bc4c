-- The size of each of the fifteen layer tables.
SELECT 'bronze_triage' AS asset, count(*) AS row_count FROM ${bronze_triage}
UNION ALL SELECT 'bronze_vitals', count(*) FROM ${bronze_vitals}
UNION ALL SELECT 'bronze_adt', count(*) FROM ${bronze_adt}
UNION ALL SELECT 'bronze_chief_complaints', count(*) FROM ${bronze_chief_complaints}
UNION ALL SELECT 'silver_triage', count(*) FROM ${silver_triage}
UNION ALL SELECT 'silver_vitals', count(*) FROM ${silver_vitals}
UNION ALL SELECT 'silver_adt', count(*) FROM ${silver_adt}
UNION ALL SELECT 'silver_chief_complaints', count(*) FROM ${silver_chief_complaints}
UNION ALL SELECT 'triage_quarantine', count(*) FROM ${triage_quarantine}
UNION ALL SELECT 'patient_location_history', count(*) FROM ${patient_location_history}
UNION ALL SELECT 'patient_360', count(*) FROM ${patient_360}
UNION ALL SELECT 'hospital_command_center', count(*) FROM ${hospital_command_center}
UNION ALL SELECT 'department_hourly', count(*) FROM ${department_hourly}
UNION ALL SELECT 'live_alerts', count(*) FROM ${live_alerts}
UNION ALL SELECT 'triage_training', count(*) FROM ${triage_training}
