-- The leftmost lexicon word of each kind.
WITH complaints AS (
    SELECT *, regexp_extract_all(chief_complaint_clean, '\pL+') AS terms
    FROM ${silver_chief_complaints}
), words AS (
    SELECT event_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM complaints
)
SELECT event_id, patient_id, encounter_id,
       arg_min(term, place) FILTER (term_kind = 'body_part') AS body_part,
       arg_min(term, place) FILTER (term_kind = 'symptom') AS symptom,
       arg_min(term, place) FILTER (term_kind = 'severity_hint') AS severity_hint
FROM complaints LEFT JOIN words USING (event_id) LEFT JOIN complaint_lexicon USING (term)
GROUP BY ALL
