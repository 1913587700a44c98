"""Branch and anti-money-laundering (AML) reporting for a bank's ledger, on Apache Spark."""

__version__ = "0.1.0"
