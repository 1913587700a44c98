-- The ends of all trails of payments of at least 5000 from reported customers' accounts.
WITH RECURSIVE payments AS (
    SELECT DISTINCT transaction_id, posted_at,
           account_id AS payer, counterparty_account_id AS payee, -amount AS paid
    FROM bank_transaction
    WHERE amount < 0 AND account_id <> counterparty_account_id
),
sources AS (
    SELECT DISTINCT account_id
    FROM bank_account
    JOIN customer_reviews USING (customer_id)
    WHERE outcome = 'REPORTED'
),
trails (account_id, hops, reached_at) AS (
    SELECT payee, 1, posted_at
    FROM sources JOIN payments ON payer = account_id
    WHERE paid >= 5000
    UNION
    SELECT payee, hops + 1, posted_at
    FROM trails JOIN payments ON payer = account_id
    WHERE paid >= 5000 AND posted_at > reached_at
)
SELECT account_id, min(hops) AS hops, min(reached_at) AS first_reached_at
FROM trails
ANTI JOIN sources USING (account_id)
GROUP BY account_id
