-- The ranges of numbers missing between neighbouring transaction ids.
WITH neighbours AS (
    SELECT transaction_id, lag(transaction_id) OVER (ORDER BY transaction_id) AS previous_id
    FROM (SELECT DISTINCT transaction_id FROM bank_transaction)
)
SELECT previous_id + 1 AS first_missing, transaction_id - 1 AS last_missing,
       transaction_id - previous_id - 1 AS missing_count
FROM neighbours
WHERE transaction_id - previous_id > 1
