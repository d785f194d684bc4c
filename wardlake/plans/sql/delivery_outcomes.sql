-- For each of two deliveries and each feed: its records, and how many have ids, are late or repeat.
WITH delivered AS (
    SELECT *, if(landed_at < TIMESTAMPTZ '2026-03-13 00:00:00+00', 1, 2) AS run_no,
           event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL AS has_ids
    FROM ${delivered_records}
), timed AS (
    SELECT *, (run_no = 2 AND has_ids AND event_ts + INTERVAL 24 HOUR
               <= max(event_ts) FILTER (run_no = 1 AND has_ids) OVER (PARTITION BY feed)) IS TRUE
              AS is_late
    FROM delivered
), judged AS (
    SELECT *, has_ids AND NOT is_late AND 1 < row_number() OVER (
                  PARTITION BY feed, has_ids, is_late, event_id ORDER BY landed_at, record_id)
              AS is_repeat
    FROM timed
)
SELECT run_no, feed, count(*) AS records, count(*) FILTER (has_ids) AS identified,
       count(*) FILTER (is_late) AS late, count(*) FILTER (is_repeat) AS repeated
FROM judged
GROUP BY ALL
