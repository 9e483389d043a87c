"""Model scoring for applicants, uploads and the prediction history."""
