-- Each reading joined to the version that was valid when it was taken.
SELECT vital_date,
       coalesce(if(h.event_type = 'A03_DISCHARGE', NULL, h.department), 'Unknown') AS department,
       count(*) AS readings,
       count(*) FILTER (operational_alert_flag) AS alert_readings,
       count(DISTINCT v.patient_id) FILTER (operational_alert_flag) AS alert_patients
FROM ${silver_vitals} v
LEFT JOIN ${patient_location_history} h
       ON h.patient_id = v.patient_id AND h.encounter_id = v.encounter_id
      AND h.start_at <= v.event_ts AND v.event_ts < coalesce(h.end_at, 'infinity')
GROUP BY ALL
