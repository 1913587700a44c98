-- Sets of accounts that all reach each other through payments of at least 10000.
WITH RECURSIVE payments AS (
    SELECT DISTINCT transaction_id, posted_at,
           account_id AS payer, counterparty_account_id AS payee, -amount AS paid
    FROM bank_transaction
    WHERE amount < 0 AND account_id <> counterparty_account_id
),
links AS (
    SELECT * FROM payments WHERE paid >= 10000
),
reach (origin, reached) AS (
    SELECT payer, payee FROM links
    UNION
    SELECT origin, payee FROM reach JOIN links ON payer = reached
),
members AS (
    SELECT there.origin AS account_id, min(there.reached) AS ring_id
    FROM reach there
    JOIN reach back ON back.origin = there.reached AND back.reached = there.origin
    GROUP BY there.origin
),
amounts AS (
    SELECT sender.ring_id, sum(paid)::DECIMAL(28, 2) AS ring_amount
    FROM links
    JOIN members sender ON sender.account_id = payer
    JOIN members receiver ON receiver.account_id = payee AND receiver.ring_id = sender.ring_id
    GROUP BY sender.ring_id
)
SELECT account_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_accounts, ring_amount
FROM members
JOIN amounts USING (ring_id)
