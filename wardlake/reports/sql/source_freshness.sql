-- The age of each feed's newest accepted event.
WITH newest(feed, newest_event_ts) AS (
    SELECT 'triage', max(event_ts) FROM ${silver_triage}
    UNION ALL SELECT 'vitals', max(event_ts) FROM ${silver_vitals}
    UNION ALL SELECT 'adt', max(event_ts) FROM ${silver_adt}
    UNION ALL SELECT 'chief_complaints', max(event_ts) FROM ${silver_chief_complaints}
)
SELECT *,
       (epoch_us(TIMESTAMPTZ '2026-03-16 06:00:00+00') - epoch_us(newest_event_ts)) / 3600e6
           AS age_hours,
       CASE WHEN age_hours IS NULL THEN 'missing'
            WHEN age_hours < -1 THEN 'future'
            WHEN age_hours > 30 THEN 'stale'
            ELSE 'fresh'
       END AS status
FROM newest
