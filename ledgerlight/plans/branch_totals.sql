-- Count and amount per branch id and name.
SELECT branch_id, branch_name,
       count(*) AS total_transactions, sum(amount)::DOUBLE AS total_amount
FROM bank_transaction
JOIN bank_account USING (account_id)
JOIN bank_branch USING (branch_id)
GROUP BY branch_id, branch_name
