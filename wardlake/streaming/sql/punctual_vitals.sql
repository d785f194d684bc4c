-- Identified vitals that are newer than the cutoff of the day they landed on.
WITH identified AS (
    SELECT *, timezone('UTC', landed_at)::DATE AS landing_date
    FROM vitals_feed
    WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
), cutoffs AS (
    SELECT landing_date,
           max(max(event_ts)) OVER (
               ORDER BY landing_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 24 HOUR AS cutoff_ts
    FROM identified
    GROUP BY landing_date
)
SELECT *
FROM identified JOIN cutoffs USING (landing_date)
WHERE cutoff_ts IS NULL OR event_ts > cutoff_ts
