-- Rejected raw records per landing day and reason.
SELECT timezone('UTC', landed_at)::DATE AS landing_date, rejection_reason, count(*) AS records
FROM ${rejected_triage_records}
GROUP BY ALL
