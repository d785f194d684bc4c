-- The category with the most votes of each distinct text.
WITH texts AS (
    SELECT DISTINCT chief_complaint_clean FROM ${silver_chief_complaints}
), words AS (
    SELECT *, unnest(regexp_extract_all(chief_complaint_clean, '\pL+')) AS term FROM texts
), votes AS (
    SELECT chief_complaint_clean, category, count(*) AS votes,
           list_position(['trauma', 'cardiac', 'respiratory', 'neurological', 'gastrointestinal'],
                         category) AS priority
    FROM words JOIN complaint_lexicon USING (term)
    WHERE priority > 0
    GROUP BY ALL
)
SELECT chief_complaint_clean,
       coalesce(first(category ORDER BY votes DESC, priority), 'general') AS clinical_category
FROM texts LEFT JOIN votes USING (chief_complaint_clean)
GROUP BY ALL
