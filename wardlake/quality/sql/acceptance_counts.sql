-- One subquery per figure.
WITH patients AS ${patient_360},
training AS ${triage_training},
earlier_triage AS (
    SELECT *
    FROM triage_feed
    WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
      AND landed_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, record_id) = 1
)
SELECT (SELECT count(*) FROM patients) AS patient_rows,
       (SELECT count(DISTINCT patient_id) FROM patients) AS unique_patients,
       (SELECT count(*) FROM patients WHERE is_currently_admitted AND current_department IS NULL)
           AS admitted_without_department,
       (SELECT count(latest_vital_ts) FROM patients p ANTI JOIN ${silver_vitals} v
            ON v.patient_id = p.patient_id AND v.encounter_id = p.encounter_id
           AND v.event_ts = p.latest_vital_ts) AS inconsistent_current_vitals,
       (SELECT count(*) FROM stored_predictions) AS scored_rows,
       (SELECT count(DISTINCT patient_id) FROM stored_predictions) AS distinct_scored_patients,
       (SELECT count(DISTINCT encounter_id) FROM stored_predictions) AS distinct_scored_encounters,
       (SELECT count(*) FROM stored_predictions
        WHERE (predicted_triage_acuity BETWEEN 1 AND 5) IS NOT TRUE) AS invalid_labels,
       (SELECT count(*) FROM training) AS training_encounter_rows,
       (SELECT count(DISTINCT patient_id) FROM training) AS historical_patients,
       (SELECT count(*) FROM patients)
           - (SELECT count(DISTINCT patient_id) FROM earlier_triage
              WHERE triage_acuity BETWEEN 1 AND 5 AND age BETWEEN 0 AND 120) AS new_patients,
       (SELECT coalesce(sum(num_patients), 0)::BIGINT FROM run_manifests
        WHERE generated_at_utc >= TIMESTAMPTZ '2026-03-16 00:00:00+00') AS declared_new_patients
