-- First arrivals that hold more than spaces.
SELECT * EXCLUDE (record_id, landed_at),
       lower(trim(chief_complaint_raw, ' ')) AS chief_complaint_clean
FROM ${first_chief_complaints_arrivals}
WHERE trim(chief_complaint_raw, ' ') <> ''
