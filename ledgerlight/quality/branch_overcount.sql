-- Branch totals as reported, and with each transaction taken once.
WITH entries AS (
    SELECT branch_id, branch_name, transaction_id, amount,
           count(*) AS times, sum(amount) AS reported
    FROM bank_transaction
    JOIN bank_account USING (account_id)
    JOIN bank_branch USING (branch_id)
    GROUP BY ALL
)
SELECT branch_id, branch_name,
       sum(times)::BIGINT AS reported_transactions,
       sum(reported)::DECIMAL(28, 2) AS reported_amount,
       count(*) AS distinct_transactions,
       sum(amount)::DECIMAL(28, 2) AS distinct_amount,
       (sum(times) - count(*))::BIGINT AS excess_transactions
FROM entries
GROUP BY branch_id, branch_name
