-- Business days on which a customer's cash in or out is above 10000.
WITH held AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, customer_id FROM bank_account) USING (account_id)
    WHERE customer_id IS NOT NULL
),
names AS (
    SELECT customer_id, min(name) AS name FROM bank_customer GROUP BY customer_id
),
daily AS (
    SELECT customer_id, transaction_date, count(*) AS cash_transactions,
           coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS cash_in,
           coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS cash_out
    FROM held
    WHERE upper(trim(transaction_type, ' ')) = 'CASH'
      AND amount IS NOT NULL
      AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, name, transaction_date, cash_in, cash_out, cash_transactions
FROM daily
LEFT JOIN names USING (customer_id)
WHERE cash_in > 10000 OR cash_out > 10000
