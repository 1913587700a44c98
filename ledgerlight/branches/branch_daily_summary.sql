-- Branch totals per business day, and from the start of its month.
WITH daily AS (
    SELECT branch_id, branch_name, transaction_date,
           count(*) AS total_transactions, sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM bank_transaction
    JOIN bank_account USING (account_id)
    JOIN bank_branch USING (branch_id)
    GROUP BY ALL
)
SELECT *,
       if(transaction_date IS NULL, NULL, sum(total_transactions) OVER to_date)::BIGINT
           AS mtd_transactions,
       if(transaction_date IS NULL, NULL, sum(total_amount) OVER to_date)::DECIMAL(28, 2)
           AS mtd_amount
FROM daily
WINDOW to_date AS (
    PARTITION BY branch_id, branch_name, date_trunc('month', transaction_date)
    ORDER BY transaction_date
)
