-- Each rule over the rows that it sees.
WITH counts(rule_name, checked_rows, passed_rows) AS (
    SELECT 'triage_has_ids', count(*), count(*) FILTER (
        event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL)
    FROM triage_feed
    UNION ALL
    SELECT 'vitals_has_ids', count(*), count(*) FILTER (
        event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL)
    FROM vitals_feed
    UNION ALL
    SELECT 'adt_has_ids', count(*), count(*) FILTER (
        event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL)
    FROM adt_feed
    UNION ALL
    SELECT 'complaint_has_ids', count(*), count(*) FILTER (
        event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL)
    FROM complaint_feed
    UNION ALL
    SELECT 'valid_acuity', count(*), count(*) FILTER (
        triage_acuity BETWEEN 1 AND 5)
    FROM ${first_triage_arrivals}
    UNION ALL
    SELECT 'age_in_demo_range', count(*), count(*) FILTER (
        age BETWEEN 0 AND 120)
    FROM ${first_triage_arrivals}
    UNION ALL
    SELECT 'vital_ids', count(*), count(*) FILTER (
        event_id IS NOT NULL AND patient_id IS NOT NULL)
    FROM ${first_vitals_arrivals}
    UNION ALL
    SELECT 'valid_adt_event', count(*), count(*) FILTER (
        event_type IN ('A01_ADMIT', 'A02_TRANSFER', 'A03_DISCHARGE'))
    FROM ${first_adt_arrivals}
    UNION ALL
    SELECT 'complaint_present', count(*), count(*) FILTER (
        regexp_matches(chief_complaint_raw, '[^ ]'))
    FROM ${first_chief_complaints_arrivals}
)
SELECT rule_name, checked_rows, checked_rows - passed_rows AS failed_rows FROM counts
