-- The rules as a table; the lowest matching priority wins.
WITH rules(priority, keyword_group, pattern) AS (
    VALUES (1, 'Cardiac-related keyword', 'chest|palpitation'),
           (2, 'Respiratory keyword', 'cough|breath'),
           (3, 'Digestive keyword', 'abdominal|vomit|nausea'),
           (4, 'Neurological keyword', 'headache|dizz'),
           (5, 'Injury keyword', 'injury|laceration|fall'),
           (6, 'Other keyword', '')
), grouped AS (
    SELECT arg_min(keyword_group, priority) AS keyword_group
    FROM ${silver_chief_complaints} JOIN rules ON regexp_matches(chief_complaint_clean, pattern)
    GROUP BY event_id
)
SELECT keyword_group, count(*) AS complaint_records FROM grouped GROUP BY ALL
