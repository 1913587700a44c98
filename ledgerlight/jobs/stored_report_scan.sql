-- The stored report in its six-column layout.
SELECT branch_id, branch_name, total_transactions, total_amount, region, last_audit_date
FROM stored_branch_report
