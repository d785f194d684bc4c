-- The patient snapshot of feeds without their late records. The inner names hide the input tables
-- from the definition that follows.
WITH judged_triage AS (
    SELECT *, landed_at < TIMESTAMPTZ '2026-03-13 00:00:00+00' AS is_first
    FROM triage_feed
    WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY is_first
         OR (event_ts <= max(event_ts) FILTER (is_first) OVER () - INTERVAL 24 HOUR) IS NOT TRUE
),
judged_vitals AS (
    SELECT *, landed_at < TIMESTAMPTZ '2026-03-13 00:00:00+00' AS is_first
    FROM vitals_feed
    WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY is_first
         OR (event_ts <= max(event_ts) FILTER (is_first) OVER () - INTERVAL 24 HOUR) IS NOT TRUE
),
judged_adt AS (
    SELECT *, landed_at < TIMESTAMPTZ '2026-03-13 00:00:00+00' AS is_first
    FROM adt_feed
    WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY is_first
         OR (event_ts <= max(event_ts) FILTER (is_first) OVER () - INTERVAL 24 HOUR) IS NOT TRUE
),
judged_chief_complaints AS (
    SELECT *, landed_at < TIMESTAMPTZ '2026-03-13 00:00:00+00' AS is_first
    FROM complaint_feed
    WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY is_first
         OR (event_ts <= max(event_ts) FILTER (is_first) OVER () - INTERVAL 24 HOUR) IS NOT TRUE
)
SELECT * FROM (
    WITH triage_feed AS (SELECT * EXCLUDE (is_first) FROM judged_triage),
         vitals_feed AS (SELECT * EXCLUDE (is_first) FROM judged_vitals),
         adt_feed AS (SELECT * EXCLUDE (is_first) FROM judged_adt),
         complaint_feed AS (SELECT * EXCLUDE (is_first) FROM judged_chief_complaints)
    SELECT * FROM ${patient_360}
)
