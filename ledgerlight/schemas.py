"""Schemas of the bank's tables and the published reports."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DAY = DateType()
INSTANT = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CUSTOMERS = "bank_customer"
ACCOUNTS = "bank_account"
TRANSACTIONS = "bank_transaction"
BRANCHES = "bank_branch"
BRANCH_DETAILS = "branch_operational_details"
STORED_REPORT = "stored_branch_report"
DETAIL_CHANGES = "branch_detail_changes"
ACCOUNT_CHANGES = "account_changes"
CUSTOMER_REVIEWS = "customer_reviews"

# Source tables for the two regulatory reports.
SOURCE_TABLES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, BRANCHES, BRANCH_DETAILS)

TABLE_SCHEMAS = {
    CUSTOMERS: columns(customer_id=ID, name=TEXT, birth_date=DAY),
    ACCOUNTS: columns(account_id=ID, customer_id=ID, branch_id=ID),
    TRANSACTIONS: columns(
        transaction_id=ID,
        account_id=ID,
        amount=MONEY,
        transaction_type=TEXT,
        transaction_date=DAY,
        posted_at=INSTANT,
        counterparty_account_id=ID,
        memo=TEXT,
    ),
    BRANCHES: columns(branch_id=ID, branch_name=TEXT),
    BRANCH_DETAILS: columns(
        branch_id=ID,
        region=TEXT,
        manager_name=TEXT,
        last_audit_date=DAY,
        is_active=TEXT,
    ),
    STORED_REPORT: columns(
        branch_id=ID,
        branch_name=TEXT,
        total_transactions=LongType(),
        total_amount=DoubleType(),
        region=TEXT,
        last_audit_date=DAY,
    ),
    DETAIL_CHANGES: columns(
        change_id=ID,
        branch_id=ID,
        region=TEXT,
        manager_name=TEXT,
        last_audit_date=DAY,
        is_active=TEXT,
        change_type=TEXT,
        changed_at=INSTANT,
    ),
    ACCOUNT_CHANGES: columns(
        change_id=ID,
        account_id=ID,
        customer_id=ID,
        branch_id=ID,
        change_type=TEXT,
        changed_at=INSTANT,
    ),
    CUSTOMER_REVIEWS: columns(
        review_id=ID, customer_id=ID, review_date=DAY, outcome=TEXT
    ),
}

# Branch summary schema expected by downstream consumers. Their branch id is only 32 bits.
BRANCH_SUMMARY_TARGET = columns(
    branch_id=IntegerType(),
    branch_name=TEXT,
    total_transactions=LongType(),
    total_amount=DoubleType(),
    region=TEXT,
    last_audit_date=DAY,
)


def get_primary_key(table: str) -> str:
    """Return the table's primary key column. The sources don't enforce it."""
    return TABLE_SCHEMAS[table].names[0]
