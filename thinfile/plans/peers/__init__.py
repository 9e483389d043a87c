"""Compare applicants with their peer groups."""
