-- First arrivals with their three-valued alert flag.
SELECT * EXCLUDE (record_id, landed_at),
       spo2 < 90 OR heart_rate > 130 OR heart_rate < 45 OR systolic_bp < 85
           OR temperature_c > 39.5 OR fall_detected AS operational_alert_flag,
       timezone('UTC', event_ts)::DATE AS vital_date
FROM ${first_vitals_arrivals}
