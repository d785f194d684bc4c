-- Keys, features and label of every accepted triage.
SELECT patient_id, encounter_id, arrival_mode, arrival_hour, arrival_day, age, sex, systolic_bp,
       diastolic_bp, heart_rate, respiratory_rate, temperature_c, spo2, gcs_total, pain_score,
       num_prior_visits, shock_index, triage_acuity, source
FROM ${silver_triage}
