-- First arrivals with a valid acuity and age, and their derived measures.
SELECT * EXCLUDE (record_id, landed_at),
       CASE WHEN systolic_bp > 0 THEN heart_rate::DOUBLE / systolic_bp END AS shock_index,
       TRY_CAST(systolic_bp::BIGINT - diastolic_bp AS INTEGER) AS pulse_pressure,
       timezone('UTC', event_ts)::DATE AS arrival_date,
       hour(timezone('UTC', event_ts))::INTEGER AS arrival_hour_event,
       'accepted' AS data_quality_status
FROM ${first_triage_arrivals}
WHERE triage_acuity BETWEEN 1 AND 5 AND age BETWEEN 0 AND 120
