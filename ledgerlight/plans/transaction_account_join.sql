-- Every transaction beside each row of its account.
SELECT account_id, transaction_id, amount, transaction_type, transaction_date,
       customer_id, branch_id
FROM bank_transaction
JOIN bank_account USING (account_id)
