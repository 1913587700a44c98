-- Branch totals with their details unmasked.
WITH totals AS (
    SELECT branch_id, branch_name,
           count(*) AS total_transactions, sum(amount)::DOUBLE AS total_amount
    FROM bank_transaction
    JOIN bank_account USING (account_id)
    JOIN bank_branch USING (branch_id)
    GROUP BY branch_id, branch_name
)
SELECT *
FROM totals
LEFT JOIN branch_operational_details USING (branch_id)
