"""Training, persistence and scoring of repayment models."""
