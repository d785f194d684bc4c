-- Every version expanded to the full hours that it covers.
WITH candidates AS (
    SELECT *, unnest(generate_series(
               timezone('UTC', date_trunc('hour', timezone('UTC', start_at))),
               least(end_at, TIMESTAMPTZ '2026-03-16 06:00:00+00'),
               INTERVAL 1 HOUR)) AS census_hour
    FROM ${patient_location_history}
    WHERE event_type <> 'A03_DISCHARGE'
)
SELECT census_hour, coalesce(department, 'Unknown') AS department,
       count(*) AS encounters, count(*) FILTER (bed_id IS NULL) AS without_bed
FROM candidates
WHERE start_at <= census_hour AND (end_at IS NULL OR end_at > census_hour)
GROUP BY ALL
