-- Positive balances, shared out in whole cents among their holders, and covered up to 100,000.
WITH deposits AS (
    SELECT account_id, (sum(amount) * 100)::HUGEINT AS cents
    FROM (SELECT DISTINCT * FROM bank_transaction WHERE account_id IS NOT NULL)
    GROUP BY account_id
    HAVING sum(amount) > 0
),
holders AS (
    SELECT account_id, customer_id,
           count(*) OVER (PARTITION BY account_id) AS holders,
           row_number() OVER (PARTITION BY account_id ORDER BY customer_id) AS place
    FROM (SELECT DISTINCT account_id, customer_id FROM bank_account WHERE customer_id IS NOT NULL)
),
shares AS (
    SELECT customer_id, CASE WHEN customer_id IS NULL THEN account_id END AS account_id,
           coalesce(cents // holders + (place <= cents % holders)::INTEGER, cents) AS cents
    FROM deposits
    LEFT JOIN holders USING (account_id)
)
SELECT customer_id, account_id, count(*) AS accounts,
       (sum(cents)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS deposit_amount,
       least(deposit_amount, 100000)::DECIMAL(28, 2) AS covered_amount,
       (deposit_amount - covered_amount)::DECIMAL(28, 2) AS uncovered_amount
FROM shares
GROUP BY customer_id, account_id
