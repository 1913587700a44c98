-- Each account's transactions in posting order, with the running net amount.
WITH ledger AS (
    SELECT DISTINCT * FROM bank_transaction
)
SELECT transaction_id, account_id, posted_at, amount, row_number() OVER so_far AS line_no,
       (sum(coalesce(amount, 0)) OVER so_far)::DECIMAL(28, 2) AS balance
FROM ledger
WHERE account_id IS NOT NULL
WINDOW so_far AS (PARTITION BY account_id ORDER BY posted_at, transaction_id)
