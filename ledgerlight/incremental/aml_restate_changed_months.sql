-- The months of an AML table that is written for the first time.
WITH aml AS (
    SELECT c.customer_id, c.name, a.account_id,
           t.transaction_id, t.amount, t.transaction_type, t.transaction_date
    FROM bank_customer c
    JOIN bank_account a ON a.customer_id = c.customer_id
    JOIN bank_transaction t ON t.account_id = a.account_id
)
SELECT date_trunc('month', transaction_date)::DATE AS month_start,
       0::BIGINT AS rows_before, count(*) AS rows_after,
       0::DECIMAL(28, 2) AS amount_before, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_after,
       'new' AS status
FROM aml
GROUP BY month_start
