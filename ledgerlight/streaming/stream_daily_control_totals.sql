-- Totals of the distinct transactions of each business day.
WITH ledger AS (
    SELECT DISTINCT * FROM bank_transaction
)
SELECT transaction_date, count(*) AS transactions,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS credit_amount,
       coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS debit_amount,
       max(posted_at) AS last_posted_at
FROM ledger
GROUP BY transaction_date
