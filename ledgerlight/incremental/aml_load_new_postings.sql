-- The AML table after its first load.
SELECT c.customer_id, c.name, a.account_id,
       t.transaction_id, t.amount, t.transaction_type, t.transaction_date, 1 AS load_no
FROM bank_customer c
JOIN bank_account a ON a.customer_id = c.customer_id
JOIN bank_transaction t ON t.account_id = a.account_id
