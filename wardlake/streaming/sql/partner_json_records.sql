-- Each field of each JSON object, if its JSON type fits.
WITH documents AS (
    SELECT if(json_valid(line_text), line_text, 'null') AS j, file_path, line_no
    FROM landing_lines
    WHERE starts_with(file_path, 'events/vitals/')
), parsed AS (
    SELECT if(json_type(j, 'event_id') IN ('OBJECT', 'ARRAY'), NULL, j ->> 'event_id')
               AS event_id,
           if(json_type(j, 'patient_id') IN ('OBJECT', 'ARRAY'), NULL, j ->> 'patient_id')
               AS patient_id,
           if(json_type(j, 'encounter_id') IN ('OBJECT', 'ARRAY'), NULL, j ->> 'encounter_id')
               AS encounter_id,
           if(regexp_full_match(j ->> 'event_ts',
                  '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'),
              TRY_CAST(j ->> 'event_ts' AS TIMESTAMPTZ), NULL) AS event_ts,
           if(json_type(j, 'heart_rate') IN ('BIGINT', 'UBIGINT'),
              TRY_CAST(j ->> 'heart_rate' AS INTEGER), NULL) AS heart_rate,
           if(json_type(j, 'spo2') IN ('BIGINT', 'UBIGINT'),
              TRY_CAST(j ->> 'spo2' AS INTEGER), NULL) AS spo2,
           if(json_type(j, 'systolic_bp') IN ('BIGINT', 'UBIGINT'),
              TRY_CAST(j ->> 'systolic_bp' AS INTEGER), NULL) AS systolic_bp,
           if(json_type(j, 'diastolic_bp') IN ('BIGINT', 'UBIGINT'),
              TRY_CAST(j ->> 'diastolic_bp' AS INTEGER), NULL) AS diastolic_bp,
           if(json_type(j, 'temperature_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              TRY_CAST(j ->> 'temperature_c' AS DOUBLE), NULL) AS temperature_c,
           if(json_type(j, 'respiratory_rate') IN ('BIGINT', 'UBIGINT'),
              TRY_CAST(j ->> 'respiratory_rate' AS INTEGER), NULL) AS respiratory_rate,
           if(json_type(j, 'fall_detected') IN ('BOOLEAN'),
              TRY_CAST(j ->> 'fall_detected' AS BOOLEAN), NULL) AS fall_detected,
           if(json_type(j, 'source') IN ('OBJECT', 'ARRAY'), NULL, j ->> 'source')
               AS source,
           file_path, line_no
    FROM documents
    WHERE json_type(j) = 'OBJECT'
)
SELECT * FROM parsed WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
