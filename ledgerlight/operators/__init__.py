"""DataFrame operators shared by the reports, checks and monitoring rules."""
