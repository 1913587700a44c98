-- Runs of five or more debits on an account, each within 30 minutes of the one before.
WITH ledger AS (
    SELECT DISTINCT * FROM bank_transaction
),
paused AS (
    SELECT *, posted_at - lag(posted_at) OVER (PARTITION BY account_id ORDER BY posted_at) AS pause
    FROM ledger
    WHERE account_id IS NOT NULL AND amount < 0
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER so_far AS burst
    FROM paused
    WINDOW so_far AS (PARTITION BY account_id ORDER BY posted_at)
)
SELECT account_id, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
       count(*) AS debits, sum(-amount)::DECIMAL(28, 2) AS debit_amount
FROM numbered
GROUP BY account_id, burst
HAVING count(*) >= 5
