"""Complaint classification and document chunking."""
