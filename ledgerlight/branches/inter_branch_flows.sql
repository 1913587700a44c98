-- Payments between each two branches, gross and net of the opposite direction.
WITH payments AS (
    SELECT DISTINCT transaction_id, posted_at,
           account_id AS payer, counterparty_account_id AS payee, -amount AS paid
    FROM bank_transaction
    WHERE amount < 0 AND account_id <> counterparty_account_id
),
homes AS (
    SELECT account_id, min(branch_id) AS branch_id FROM bank_account GROUP BY account_id
),
flows AS (
    SELECT sender.branch_id AS from_branch_id, receiver.branch_id AS to_branch_id,
           count(*) AS payments, sum(paid)::DECIMAL(28, 2) AS gross_amount
    FROM payments
    LEFT JOIN homes sender ON sender.account_id = payer
    LEFT JOIN homes receiver ON receiver.account_id = payee
    GROUP BY ALL
)
SELECT f.*, (f.gross_amount - coalesce(back.gross_amount, 0))::DECIMAL(28, 2) AS net_amount
FROM flows f
LEFT JOIN flows back
       ON back.from_branch_id IS NOT DISTINCT FROM f.to_branch_id
      AND back.to_branch_id IS NOT DISTINCT FROM f.from_branch_id
