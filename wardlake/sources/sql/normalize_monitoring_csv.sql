-- One row per cell, matched to the header cell in the same place.
WITH lines AS (
    SELECT file_path, line_no,
           regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1) AS raw_cells
    FROM landing_lines
    WHERE starts_with(file_path, 'uploads/monitoring/') AND line_text <> ''
), raw_cells AS (
    SELECT file_path, line_no, generate_subscripts(raw_cells, 1) AS place,
           trim(unnest(raw_cells), ' ') AS raw
    FROM lines
), cells AS (
    SELECT *, if(regexp_full_match(raw, '"(?:[^"]|"")*"'),
                 trim(replace(raw[2:-2], '""', '"'), ' '), raw) AS cell
    FROM raw_cells
), headers AS (
    SELECT file_path, place, regexp_replace(lower(cell), '[^a-z0-9]', '', 'g') AS name
    FROM cells
    WHERE line_no = 1
), texts AS (
    SELECT file_path, line_no,
           arg_min(c.cell, place) FILTER (name IN ('patientid', 'patientnumber'))
               AS patient_id,
           arg_min(c.cell, place) FILTER (name IN ('eventts', 'recordedat'))
               AS event_ts,
           arg_min(c.cell, place) FILTER (name IN ('heartrate', 'heartratebpm', 'hr'))
               AS heart_rate,
           arg_min(c.cell, place) FILTER (name IN ('spo2', 'spo2level'))
               AS spo2,
           arg_min(c.cell, place) FILTER (name IN ('systolicbp', 'sbp'))
               AS systolic_bp,
           arg_min(c.cell, place) FILTER (name IN ('diastolicbp', 'dbp'))
               AS diastolic_bp,
           arg_min(c.cell, place) FILTER (name IN ('temperaturec', 'bodytemperature'))
               AS temperature_c,
           arg_min(c.cell, place) FILTER (name IN ('falldetected', 'falldetection'))
               AS fall_detected
    FROM cells c LEFT JOIN headers USING (file_path, place)
    WHERE line_no <> 1
    GROUP BY ALL
)
SELECT file_path, line_no, nullif(patient_id, '') AS patient_id,
       TRY_CAST(regexp_extract(
           event_ts, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$'
       ) AS TIMESTAMPTZ) AS event_ts,
       TRY_CAST(regexp_extract(heart_rate, '^[+-]?\d+$') AS INTEGER) AS heart_rate,
       TRY_CAST(regexp_extract(spo2, '^[+-]?\d+$') AS INTEGER) AS spo2,
       TRY_CAST(regexp_extract(systolic_bp, '^[+-]?\d+$') AS INTEGER) AS systolic_bp,
       TRY_CAST(regexp_extract(diastolic_bp, '^[+-]?\d+$') AS INTEGER) AS diastolic_bp,
       TRY_CAST(regexp_extract(temperature_c, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
           AS temperature_c,
       CASE WHEN lower(fall_detected) IN ('yes', 'true', '1') THEN true
            WHEN lower(fall_detected) IN ('no', 'false', '0') THEN false
       END AS fall_detected
FROM texts
