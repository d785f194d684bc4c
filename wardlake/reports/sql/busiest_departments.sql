-- Departments numbered by their admitted patients.
SELECT current_department, count(*) AS patients,
       row_number() OVER (ORDER BY count(*) DESC, current_department NULLS LAST)::INTEGER
           AS position
FROM ${patient_360}
WHERE is_currently_admitted
GROUP BY current_department
