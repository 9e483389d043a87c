"""Column expressions. Each business formula is defined here once and shared by every job."""
