-- Gaps filled with the training side's medians and most frequent values.
WITH labelled AS (
    SELECT s.split, t.* REPLACE (if(isnan(temperature_c), NULL, temperature_c) AS temperature_c)
    FROM ${patient_holdout_split} s JOIN ${silver_triage} t USING (event_id)
), train AS (
    SELECT * FROM labelled WHERE split = 'train'
)
SELECT event_id, split,
       coalesce(age, (SELECT median(age) FROM train)) AS age,
       coalesce(systolic_bp, (SELECT median(systolic_bp) FROM train)) AS systolic_bp,
       coalesce(diastolic_bp, (SELECT median(diastolic_bp) FROM train)) AS diastolic_bp,
       coalesce(heart_rate, (SELECT median(heart_rate) FROM train)) AS heart_rate,
       coalesce(respiratory_rate, (SELECT median(respiratory_rate) FROM train)) AS respiratory_rate,
       coalesce(temperature_c, (SELECT median(temperature_c) FROM train)) AS temperature_c,
       coalesce(spo2, (SELECT median(spo2) FROM train)) AS spo2,
       coalesce(gcs_total, (SELECT median(gcs_total) FROM train)) AS gcs_total,
       coalesce(pain_score, (SELECT median(pain_score) FROM train)) AS pain_score,
       coalesce(num_prior_visits, (SELECT median(num_prior_visits) FROM train)) AS num_prior_visits,
       coalesce(arrival_hour, (SELECT median(arrival_hour) FROM train)) AS arrival_hour,
       coalesce(shock_index, (SELECT median(shock_index) FROM train)) AS shock_index,
       coalesce(arrival_mode, (SELECT arrival_mode FROM train GROUP BY ALL
           ORDER BY count(arrival_mode) DESC, arrival_mode LIMIT 1)) AS arrival_mode,
       coalesce(arrival_day, (SELECT arrival_day FROM train GROUP BY ALL
           ORDER BY count(arrival_day) DESC, arrival_day LIMIT 1)) AS arrival_day,
       coalesce(sex, (SELECT sex FROM train GROUP BY ALL
           ORDER BY count(sex) DESC, sex LIMIT 1)) AS sex
FROM labelled
