-- Admissions per observed hour.
SELECT event_hour AS ts, events AS admissions,
       row_number() OVER (ORDER BY event_hour DESC) <= 24 AS is_recent
FROM ${flow_by_hour}
WHERE event_type = 'A01_ADMIT'
