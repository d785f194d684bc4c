-- Walks through the punctual copies of each id, remembering the event time of the one last kept.
WITH RECURSIVE copies AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, record_id) AS copy_no
    FROM ${punctual_vitals}
), walk AS (
    SELECT event_id, copy_no, true AS kept, event_ts AS kept_ts FROM copies WHERE copy_no = 1
    UNION ALL
    SELECT c.event_id, c.copy_no,
           (w.kept_ts + INTERVAL 24 HOUR <= c.cutoff_ts) IS TRUE AS forgotten,
           CASE WHEN forgotten THEN c.event_ts ELSE w.kept_ts END
    FROM walk w JOIN copies c ON c.event_id = w.event_id AND c.copy_no = w.copy_no + 1
)
SELECT copies.* EXCLUDE (record_id, landed_at, landing_date, cutoff_ts, copy_no)
FROM copies JOIN walk USING (event_id, copy_no)
WHERE kept
