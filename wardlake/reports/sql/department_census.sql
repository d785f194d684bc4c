-- Admitted and alerting patients per department.
SELECT coalesce(current_department, 'Unknown') AS department, count(*) AS patient_count,
       count(*) FILTER (latest_operational_alert_flag) AS operational_alert_count
FROM ${patient_360}
WHERE is_currently_admitted
GROUP BY ALL
