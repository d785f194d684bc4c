-- The sorted lengths, in minutes, that approx_stay_percentiles summarizes.
SELECT coalesce(department, 'Unknown') AS department,
       list_sort(list((epoch_us(end_at) - epoch_us(start_at)) / 60000000)) AS minutes
FROM ${patient_location_history}
WHERE event_type <> 'A03_DISCHARGE' AND end_at IS NOT NULL
GROUP BY ALL
