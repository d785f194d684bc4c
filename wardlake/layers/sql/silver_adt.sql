-- First arrivals of a known event type.
SELECT * EXCLUDE (record_id, landed_at), timezone('UTC', event_ts)::DATE AS event_date
FROM ${first_adt_arrivals}
WHERE event_type IN ('A01_ADMIT', 'A02_TRANSFER', 'A03_DISCHARGE')
