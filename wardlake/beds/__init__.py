"""Bed occupancy, bed assignment and audits of bed use."""
