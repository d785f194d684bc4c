-- Events and distinct patients per hour, department and type.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS event_hour,
       department, event_type,
       count(*) AS event_count, count(DISTINCT patient_id) AS patient_count
FROM ${silver_adt}
GROUP BY ALL
