-- Precision and recall per label, then their unweighted means.
WITH confusion AS (
    SELECT * FROM ${confusion_matrix} WHERE prediction IS NOT NULL
), labels AS (
    SELECT DISTINCT model_version, unnest([truth, prediction]) AS label FROM confusion
), per_label AS (
    SELECT model_version,
           sum(if(truth = label, cases, 0)) AS actual,
           sum(if(prediction = label, cases, 0)) AS predicted,
           sum(if(truth = label AND prediction = label, cases, 0)) AS hits,
           if(predicted = 0, 0, hits / predicted) AS p,
           if(actual = 0, 0, hits / actual) AS r
    FROM labels JOIN confusion USING (model_version)
    GROUP BY model_version, label
)
SELECT model_version, sum(actual)::BIGINT AS cases, sum(hits) / sum(actual) AS accuracy,
       avg(r) FILTER (actual > 0) AS balanced_accuracy,
       avg(p) AS precision_macro, avg(r) AS recall_macro,
       avg(if(p + r = 0, 0, 2 * p * r / (p + r))) AS f1_macro
FROM per_label
GROUP BY model_version
