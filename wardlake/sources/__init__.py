"""Readers and writers for input tables, landing files, partner uploads and stored tables."""
