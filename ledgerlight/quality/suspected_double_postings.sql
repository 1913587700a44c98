-- Transactions posted within a minute of the previous one like them.
WITH ledger AS (
    SELECT DISTINCT * FROM bank_transaction
)
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id,
       account_id, amount,
       epoch_us(posted_at) - epoch_us(lag(posted_at) OVER alike) AS gap_micros
FROM ledger
WHERE account_id IS NOT NULL AND amount <> 0
WINDOW alike AS (
    PARTITION BY account_id, amount, transaction_type, counterparty_account_id
    ORDER BY posted_at, transaction_id
)
QUALIFY gap_micros <= 60000000
