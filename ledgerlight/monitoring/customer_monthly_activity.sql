-- Counts and amounts per customer and business month.
WITH held AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, customer_id FROM bank_account) USING (account_id)
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) AS transactions,
       count(DISTINCT account_id) AS accounts,
       count(DISTINCT transaction_date) AS active_days,
       count(DISTINCT counterparty_account_id) AS counterparties,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS credit_amount,
       coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS debit_amount,
       max(abs(amount)) AS largest_amount
FROM held
GROUP BY ALL
