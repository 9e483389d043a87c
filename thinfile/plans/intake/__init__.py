"""Applicant data ingestion, validation, cleaning and updates."""
