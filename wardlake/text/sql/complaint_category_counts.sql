-- Complaints and distinct texts per category.
SELECT clinical_category, count(*) AS complaints,
       count(DISTINCT chief_complaint_clean) AS distinct_texts
FROM ${silver_chief_complaints} s JOIN ${complaint_categories} c USING (chief_complaint_clean)
GROUP BY ALL
