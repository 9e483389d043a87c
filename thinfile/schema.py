"""Applicant schema: column names, data types and valid values for scoring."""

from __future__ import annotations

from collections.abc import Mapping

UPI = "monthly_upi_transactions"
AMOUNT = "avg_transaction_amount"
TIMELINESS = "bill_payment_timeliness"
RECHARGE = "mobile_recharge_frequency"
AGE = "age"
LOCATION = "location_type"
INCOME = "income"
OCCUPATION = "occupation"
SAVINGS = "savings_ratio"
SPENDING = "spending_ratio"
DELAY = "payment_delay_days"
LABEL = "loan_repaid"

# The eleven input columns, in file order, with their Spark types.
INPUT_TYPES = {
    UPI: "int",
    AMOUNT: "double",
    TIMELINESS: "double",
    RECHARGE: "int",
    AGE: "int",
    LOCATION: "string",
    INCOME: "double",
    OCCUPATION: "string",
    SAVINGS: "double",
    SPENDING: "double",
    DELAY: "int",
}
RECORD_TYPES = {**INPUT_TYPES, LABEL: "int"}
DERIVED_TYPES = {
    "digital_activity_score": "double",
    "financial_discipline_score": "double",
    "is_underbanked": "int",
}

INPUTS = tuple(INPUT_TYPES)
RECORD_COLUMNS = tuple(RECORD_TYPES)
TEXT_INPUTS = (LOCATION, OCCUPATION)
NUMERIC_INPUTS = tuple(name for name in INPUTS if name not in TEXT_INPUTS)
NUMERIC_FEATURES = (*NUMERIC_INPUTS, *DERIVED_TYPES)

# Inclusive bounds of the numeric inputs at scoring time; None means no upper bound.
VALID_RANGES = {
    UPI: (0, None),
    AMOUNT: (0, None),
    TIMELINESS: (0, 1),
    RECHARGE: (0, None),
    AGE: (18, 100),
    INCOME: (0, None),
    SAVINGS: (0, 1),
    SPENDING: (0, None),
    DELAY: (0, None),
}
VALID_LOCATIONS = ("urban", "rural")

# Defaults used to impute missing text inputs during cleaning.
TEXT_DEFAULTS = {LOCATION: "rural", OCCUPATION: "gig_worker"}

HEADER_TEXT = ",".join(RECORD_COLUMNS)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
