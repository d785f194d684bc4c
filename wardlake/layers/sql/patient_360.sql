-- The latest triage, with the latest of everything else from the same encounter.
WITH complaint AS (
    SELECT *
    FROM ${silver_chief_complaints}
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, encounter_id ORDER BY event_ts DESC, event_id DESC) = 1
)
SELECT t.patient_id, t.encounter_id, t.event_ts AS triage_ts, t.age, t.sex, t.arrival_mode,
       t.triage_acuity, t.pain_score, t.num_prior_visits, t.shock_index,
       v.event_ts AS latest_vital_ts, v.heart_rate AS latest_heart_rate, v.spo2 AS latest_spo2,
       v.systolic_bp AS latest_systolic_bp, v.diastolic_bp AS latest_diastolic_bp,
       v.temperature_c AS latest_temperature_c,
       v.operational_alert_flag AS latest_operational_alert_flag,
       c.chief_complaint_clean,
       l.encounter_id AS location_encounter_id, l.department AS current_department,
       l.bed_id AS current_bed_id, l.event_type AS current_adt_event,
       l.event_ts AS location_event_ts,
       (l.event_type <> 'A03_DISCHARGE') IS TRUE AS is_currently_admitted
FROM ${latest_triage} t
LEFT JOIN ${latest_vitals} v USING (patient_id, encounter_id)
LEFT JOIN complaint c USING (patient_id, encounter_id)
LEFT JOIN ${current_location} l USING (patient_id, encounter_id)
