-- Each landing day's records per feed, with zeros for a feed that sent none.
WITH records AS ${delivered_records},
expected AS (
    SELECT DISTINCT landing_date, unnest(['triage', 'vitals', 'adt', 'chief_complaints']) AS feed
    FROM records
)
SELECT strftime(landing_date, '%Y%m%d') AS run_id, feed,
       count(record_id) AS row_count, count(DISTINCT patient_id) AS patient_count,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM expected LEFT JOIN records USING (landing_date, feed)
GROUP BY ALL
