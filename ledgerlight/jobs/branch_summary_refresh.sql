-- The stored report under the current details; branches without details stay as stored.
WITH totals AS (
    SELECT DISTINCT branch_id, branch_name, total_transactions, total_amount
    FROM stored_branch_report
)
SELECT branch_id, branch_name, total_transactions, total_amount,
       CASE WHEN is_active = 'Y' THEN region END AS region,
       CASE WHEN is_active = 'Y' THEN last_audit_date END AS last_audit_date
FROM totals
JOIN branch_operational_details USING (branch_id)
UNION ALL
SELECT *
FROM stored_branch_report
ANTI JOIN branch_operational_details USING (branch_id)
