-- Flagged latest readings of admitted current encounters.
SELECT patient_id, encounter_id, event_ts, heart_rate, spo2, systolic_bp, diastolic_bp,
       temperature_c, respiratory_rate, fall_detected, operational_alert_flag, source
FROM ${latest_vitals} v
JOIN ${patient_360} p USING (patient_id, encounter_id)
WHERE p.is_currently_admitted AND v.operational_alert_flag
