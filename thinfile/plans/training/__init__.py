"""Training data preparation, and model fitting, tuning and selection."""
