-- Once the stream is consumed, the table equals the batch AML report.
SELECT c.customer_id, c.name, a.account_id,
       t.transaction_id, t.amount, t.transaction_type, t.transaction_date
FROM bank_customer c
JOIN bank_account a ON a.customer_id = c.customer_id
JOIN bank_transaction t ON t.account_id = a.account_id
