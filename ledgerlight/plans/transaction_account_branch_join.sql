-- The rows that the branch totals count.
SELECT account_id, transaction_id, amount, transaction_type, transaction_date,
       customer_id, branch_id, branch_name
FROM bank_transaction
JOIN bank_account USING (account_id)
JOIN bank_branch USING (branch_id)
