-- The share of compared predictions that are right.
SELECT count(*) AS matched_rows, count(correct) AS compared_rows,
       count(*) FILTER (correct = 1) AS correct_rows, avg(correct) AS agreement
FROM ${triage_model_quality}
