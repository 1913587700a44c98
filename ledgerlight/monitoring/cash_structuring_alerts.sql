-- Weeks in which a customer makes at least three cash deposits of 8000 to 10000.
WITH held AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, customer_id FROM bank_account) USING (account_id)
    WHERE customer_id IS NOT NULL
),
near_limit AS (
    SELECT *
    FROM held
    WHERE upper(trim(transaction_type, ' ')) = 'CASH' AND amount BETWEEN 8000 AND 10000
)
SELECT w.customer_id, w.transaction_date AS window_end, min(d.transaction_date) AS first_date,
       count(*) AS deposits, count(DISTINCT account_id) AS accounts,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT customer_id, transaction_date FROM near_limit) w
JOIN near_limit d
  ON d.customer_id = w.customer_id
 AND d.transaction_date BETWEEN w.transaction_date - 6 AND w.transaction_date
GROUP BY ALL
HAVING count(*) >= 3
