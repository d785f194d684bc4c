-- Beds with several admitted patients, and the totals over them.
SELECT current_department, current_bed_id, count(*) AS patients,
       count(*) OVER () AS total_beds, sum(count(*)) OVER ()::BIGINT AS total_patients
FROM ${patient_360}
WHERE is_currently_admitted AND current_bed_id IS NOT NULL
GROUP BY current_department, current_bed_id
HAVING count(*) > 1
