-- A constant guess scores on one label only, so its metrics have a closed form.
WITH confusion AS (
    SELECT *, (SELECT triage_acuity FROM ${patient_holdout_split} WHERE split = 'train'
               GROUP BY ALL ORDER BY count(*) DESC, triage_acuity LIMIT 1) AS majority_label
    FROM ${confusion_matrix}
    WHERE prediction IS NOT NULL
), baseline AS (
    SELECT model_version, majority_label,
           sum(cases * (truth = majority_label)::INT) / sum(cases) AS share,
           2 * share / (share + 1) / count(DISTINCT truth) AS baseline_f1_macro,
           sign(share) / count(DISTINCT truth) AS baseline_balanced_accuracy
    FROM confusion
    GROUP BY model_version, majority_label
)
SELECT model_version, cases, majority_label, f1_macro, balanced_accuracy,
       baseline_f1_macro, baseline_balanced_accuracy,
       (f1_macro > baseline_f1_macro + 1e-12
           AND balanced_accuracy >= baseline_balanced_accuracy - 1e-12) IS TRUE AS passes
FROM ${classification_metrics} m JOIN baseline USING (model_version)
