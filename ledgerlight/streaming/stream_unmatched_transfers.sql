-- Payments without an opposite leg in the hour after them.
SELECT DISTINCT transaction_id, account_id, counterparty_account_id, amount, posted_at
FROM bank_transaction p
WHERE amount < 0
  AND account_id <> counterparty_account_id
  AND NOT EXISTS (
      FROM bank_transaction c
      WHERE c.account_id = p.counterparty_account_id
        AND c.counterparty_account_id = p.account_id
        AND c.amount = -p.amount
        AND c.posted_at BETWEEN p.posted_at AND p.posted_at + INTERVAL 1 HOUR
  )
