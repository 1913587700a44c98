-- The summary with each branch's manager and active flag.
WITH totals AS (
    SELECT branch_id, branch_name,
           count(*) AS total_transactions, sum(amount)::DOUBLE AS total_amount
    FROM bank_transaction
    JOIN bank_account USING (account_id)
    JOIN bank_branch USING (branch_id)
    GROUP BY branch_id, branch_name
)
SELECT branch_id, branch_name, total_transactions, total_amount,
       CASE WHEN is_active = 'Y' THEN region END AS region,
       manager_name,
       CASE WHEN is_active = 'Y' THEN last_audit_date END AS last_audit_date,
       is_active
FROM totals
LEFT JOIN branch_operational_details USING (branch_id)
