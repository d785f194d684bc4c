-- Decides the fate of every single record, then counts.
WITH records AS (
    SELECT *, event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL AS complete
    FROM ${delivered_records}
), cutoffs AS (
    SELECT feed, landing_date,
           (SELECT max(event_ts) - INTERVAL 24 HOUR FROM records r
            WHERE complete AND r.feed = d.feed AND r.landing_date < d.landing_date) AS cutoff_ts
    FROM (SELECT DISTINCT feed, landing_date FROM records) d
), judged AS (
    SELECT *, complete AND (event_ts <= cutoff_ts) IS NOT TRUE AS punctual
    FROM records JOIN cutoffs USING (feed, landing_date)
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY feed, punctual, event_id ORDER BY landed_at, record_id) AS copy_no
    FROM judged
)
SELECT feed, landing_date, cutoff_ts, count(*) AS delivered,
       count(*) FILTER (NOT complete) AS missing_ids,
       count(*) FILTER (complete AND NOT punctual) AS late,
       count(*) FILTER (punctual AND copy_no > 1) AS repeated,
       count(*) FILTER (punctual AND copy_no = 1) AS passed_on
FROM ranked
GROUP BY ALL
