-- The first delivered copy of each identified event.
SELECT *
FROM adt_feed
WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, record_id) = 1
