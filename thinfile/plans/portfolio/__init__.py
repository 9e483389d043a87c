"""Portfolio-level reports: risk distribution, inclusion, fairness and stress testing."""
