-- The transactions in which a branch's running turnover passes 50000 or a further 100000.
WITH booked AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, branch_id FROM bank_account) USING (account_id)
    WHERE branch_id IS NOT NULL
),
running AS (
    SELECT *, (sum(abs(amount)) OVER so_far)::DECIMAL(28, 2) AS running_total
    FROM booked
    WHERE amount IS NOT NULL
    WINDOW so_far AS (PARTITION BY branch_id ORDER BY transaction_id)
)
SELECT branch_id, transaction_id, account_id, amount, running_total,
       (((running_total + 50000) * 100)::HUGEINT // 10000000
        - ((running_total - abs(amount) + 50000) * 100)::HUGEINT // 10000000)::BIGINT AS hits
FROM running
WHERE hits > 0
