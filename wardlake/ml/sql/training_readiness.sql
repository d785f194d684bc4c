-- Counts of each job's rows as a whole and per split.
WITH expected(job, split, min_rows, min_patients) AS (
    VALUES ('release', 'all', 100, 10), ('release', 'train', 0, 0), ('release', 'test', 0, 0),
           ('comparison', 'all', 150, 30), ('comparison', 'train', 0, 0),
           ('comparison', 'validation', 0, 0), ('comparison', 'test', 0, 0)
), assigned AS (
    SELECT 'release' AS job, * FROM ${patient_holdout_split}
    UNION ALL SELECT 'comparison', * FROM ${patient_three_way_split}
), members AS (
    SELECT *, count(DISTINCT split) OVER (PARTITION BY job, patient_id) > 1 AS shared FROM assigned
    UNION ALL SELECT * REPLACE ('all' AS split), false FROM assigned
)
SELECT job, split, count(event_id) AS row_count, count(DISTINCT patient_id) AS patients,
       count(DISTINCT triage_acuity) AS classes,
       count(DISTINCT patient_id) FILTER (shared) AS shared_patients,
       row_count >= min_rows AND patients >= min_patients AND classes >= 2 AND shared_patients = 0
           AS ready
FROM expected LEFT JOIN members USING (job, split)
GROUP BY job, split, min_rows, min_patients
