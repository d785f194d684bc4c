-- Beds named by a recent latest event that is not a discharge.
SELECT DISTINCT bed_id AS bed
FROM ${current_location}
WHERE event_type <> 'A03_DISCHARGE' AND bed_id IS NOT NULL
  AND event_ts >= TIMESTAMPTZ '2026-03-14 06:00:00+00'
