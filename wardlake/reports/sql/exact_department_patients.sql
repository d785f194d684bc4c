-- The true counts that approx_department_patients estimates.
WITH events AS (
    SELECT event_date, coalesce(department, 'Unknown') AS department, patient_id
    FROM ${silver_adt}
), daily AS (
    SELECT event_date, department, count(*) AS events, count(DISTINCT patient_id) AS patients_day
    FROM events
    GROUP BY ALL
)
SELECT d.*, count(DISTINCT e.patient_id) AS patients_week
FROM daily d
JOIN events e ON e.department = d.department AND d.event_date - e.event_date BETWEEN 0 AND 6
GROUP BY ALL
