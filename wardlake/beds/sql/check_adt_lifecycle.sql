-- The event types sort in the order of a stay, so they are compared as text.
WITH steps AS (
    SELECT *, lag(event_type) OVER encounter AS type_before,
           first_value(event_type) OVER encounter AS first_event_type
    FROM ${silver_adt}
    WINDOW encounter AS (PARTITION BY patient_id, encounter_id ORDER BY event_ts, event_id)
)
SELECT patient_id, encounter_id, count(*) AS events, first_event_type,
       first_event_type <> 'A01_ADMIT' AS starts_without_admit,
       count(*) FILTER (event_type < type_before) AS backward_steps
FROM steps
GROUP BY patient_id, encounter_id, first_event_type
HAVING starts_without_admit OR backward_steps > 0
