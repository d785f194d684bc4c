"""Data quality metrics, deployment checks and reconciliation."""
