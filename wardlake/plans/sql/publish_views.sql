-- The rows behind each view.
SELECT CASE WHEN starts_with(asset, 'bronze_') THEN 'bronze'
            WHEN starts_with(asset, 'silver_')
              OR asset IN ('triage_quarantine', 'patient_location_history') THEN 'silver'
            ELSE 'gold'
       END AS layer,
       regexp_replace(asset, '^(bronze|silver)_', '') AS view_name, row_count
FROM ${layer_row_counts}
UNION ALL SELECT 'gold', 'triage_model_quality', count(*) FROM ${triage_model_quality}
UNION ALL SELECT 'gold', 'triage_predictions_current', count(*) FROM ${triage_predictions_current}
