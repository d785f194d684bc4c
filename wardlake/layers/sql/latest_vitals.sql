-- The newest reading of each encounter.
SELECT *
FROM ${silver_vitals}
QUALIFY row_number() OVER (
    PARTITION BY patient_id, encounter_id ORDER BY event_ts DESC, event_id DESC) = 1
