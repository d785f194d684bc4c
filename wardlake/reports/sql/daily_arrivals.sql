-- Arrivals and patients per day.
SELECT arrival_date, count(*) AS arrivals, count(DISTINCT patient_id) AS patients
FROM ${silver_triage}
GROUP BY ALL
