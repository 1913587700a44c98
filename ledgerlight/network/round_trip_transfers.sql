-- Payments of at least 5000 that return within 168 hours, keeping 90% to 100% at each step.
WITH payments AS (
    SELECT DISTINCT transaction_id, posted_at,
           account_id AS payer, counterparty_account_id AS payee, -amount AS paid
    FROM bank_transaction
    WHERE amount < 0 AND account_id <> counterparty_account_id
),
two_steps AS (
    SELECT a.transaction_id AS first_id, b.transaction_id AS second_id, a.payer AS account_id,
           a.paid AS sent_amount, b.paid AS returned_amount, b.payee AS reached,
           b.posted_at AS reached_at, a.posted_at + INTERVAL 168 HOUR AS deadline
    FROM payments a
    JOIN payments b ON b.payer = a.payee
    WHERE a.paid >= 5000
      AND b.posted_at > a.posted_at AND b.posted_at <= deadline
      AND b.paid BETWEEN a.paid::DECIMAL(28, 2) * 0.9 AND a.paid
)
SELECT first_id, second_id, NULL::BIGINT AS third_id, account_id, sent_amount, returned_amount
FROM two_steps
WHERE reached = account_id
UNION ALL
SELECT first_id, second_id, transaction_id, account_id, sent_amount, paid
FROM two_steps
JOIN payments ON payer = reached AND payee = account_id
WHERE posted_at > reached_at AND posted_at <= deadline
  AND paid BETWEEN returned_amount::DECIMAL(28, 2) * 0.9 AND returned_amount
