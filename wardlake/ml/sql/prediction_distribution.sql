-- Stored predictions per label.
SELECT predicted_triage_acuity, count(*) AS predictions FROM stored_predictions GROUP BY ALL
