"""Model evaluation against observed repayment outcomes."""
