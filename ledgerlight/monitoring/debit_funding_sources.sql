-- The overlaps of an account's debits and credits, each laid end to end, and what is left of debits.
WITH stretches AS (
    SELECT account_id, transaction_id, amount, posted_at::DATE AS day,
           sum(abs(amount)) OVER (
               PARTITION BY account_id, amount > 0 ORDER BY posted_at, transaction_id
           ) AS stop,
           stop - abs(amount) AS start
    FROM (SELECT DISTINCT * FROM bank_transaction WHERE account_id IS NOT NULL AND amount <> 0)
),
paid AS (
    SELECT account_id, debit.transaction_id AS debit_id, credit.transaction_id AS credit_id,
           least(debit.stop, credit.stop) - greatest(debit.start, credit.start) AS part,
           (debit.day - credit.day)::INTEGER AS held_days
    FROM stretches AS debit
    JOIN stretches AS credit USING (account_id)
    WHERE debit.amount < 0 AND credit.amount > 0
      AND debit.start < credit.stop AND credit.start < debit.stop
)
SELECT account_id, debit_id, credit_id, part::DECIMAL(18, 2) AS amount, held_days
FROM paid
UNION ALL
SELECT account_id, transaction_id, NULL, (-amount - coalesce(covered, 0))::DECIMAL(18, 2), NULL
FROM stretches
LEFT JOIN (SELECT debit_id, sum(part) AS covered FROM paid GROUP BY debit_id)
    ON debit_id = transaction_id
WHERE -amount > coalesce(covered, 0)
