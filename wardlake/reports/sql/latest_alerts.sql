-- The fifty newest live alerts.
SELECT row_number() OVER (ORDER BY event_ts DESC, patient_id)::INTEGER AS position,
       patient_id, event_ts, heart_rate, spo2, systolic_bp, temperature_c
FROM ${live_alerts}
QUALIFY position <= 50
