-- The ten customers with the greatest turnover at each branch.
WITH ledger AS (
    SELECT DISTINCT * FROM bank_transaction
),
names AS (
    SELECT customer_id, min(name) AS name FROM bank_customer GROUP BY customer_id
),
pairs AS (
    SELECT branch_id, customer_id, sum(abs(amount))::DECIMAL(28, 2) AS turnover
    FROM ledger
    JOIN (SELECT DISTINCT * FROM bank_account) USING (account_id)
    WHERE amount <> 0 AND branch_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY branch_id, customer_id
)
SELECT branch_id,
       (row_number() OVER (PARTITION BY branch_id ORDER BY turnover DESC, customer_id))::INTEGER
           AS place,
       customer_id, name, turnover,
       turnover::DOUBLE / (sum(turnover) OVER (PARTITION BY branch_id))::DOUBLE AS turnover_share
FROM pairs
LEFT JOIN names USING (customer_id)
QUALIFY place <= 10
