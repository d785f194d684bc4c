-- The first punctual copy of each reading.
SELECT * EXCLUDE (record_id, landed_at, landing_date, cutoff_ts),
       spo2 < 90 OR heart_rate > 130 OR heart_rate < 45 OR systolic_bp < 85
           OR temperature_c > 39.5 OR fall_detected AS operational_alert_flag,
       timezone('UTC', event_ts)::DATE AS vital_date
FROM ${punctual_vitals}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, record_id) = 1
