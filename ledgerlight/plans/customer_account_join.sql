-- Every account row beside each row of its customer.
SELECT customer_id, name, account_id
FROM bank_customer
JOIN bank_account USING (customer_id)
