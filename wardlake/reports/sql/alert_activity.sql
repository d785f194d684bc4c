-- The newest hundred hour-and-source groups of the past week.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS alert_hour, source,
       count(*) AS alert_records, count(*) FILTER (fall_detected) AS fall_flag_records
FROM ${live_alerts}
WHERE event_ts >= TIMESTAMPTZ '2026-03-09 06:00:00+00'
GROUP BY ALL
ORDER BY alert_hour DESC, source NULLS FIRST
LIMIT 100
