"""The triage acuity model: splits, features, training, release and scoring."""
