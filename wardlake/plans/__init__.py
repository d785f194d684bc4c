"""Multi-step pipelines: the refresh, view publishing and the daily run."""
