-- The first copy, by file and line, of each identified JSON or CSV record. The inner name hides
-- the input table from the definitions that follow.
WITH renumbered AS (
    SELECT * REPLACE (
        row_number() OVER (PARTITION BY file_path ORDER BY line_no, line_id)::INTEGER AS line_no)
    FROM landing_lines
), records AS (
    WITH landing_lines AS (SELECT * FROM renumbered)
    SELECT * FROM ${partner_json_records}
    UNION ALL BY NAME
    SELECT *, 'CSV-' || md5(file_path) || '-' || line_no AS event_id, 'monitoring_upload' AS source
    FROM ${normalize_monitoring_csv}
    WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT file_path, line_no, event_id, patient_id, encounter_id, event_ts, heart_rate, spo2,
       systolic_bp, diastolic_bp, temperature_c, respiratory_rate, fall_detected, source,
       spo2 < 90 OR heart_rate > 130 OR heart_rate < 45 OR systolic_bp < 85
           OR temperature_c > 39.5 OR fall_detected AS operational_alert_flag,
       timezone('UTC', event_ts)::DATE AS vital_date
FROM records
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_path, line_no) = 1
