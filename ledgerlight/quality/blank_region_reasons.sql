WITH totals AS (
    SELECT branch_id, branch_name, count(*) AS transactions, sum(amount) AS amount
    FROM bank_transaction
    JOIN bank_account USING (account_id)
    JOIN bank_branch USING (branch_id)
    GROUP BY branch_id, branch_name
)
SELECT CASE WHEN d.branch_id IS NULL THEN 'no_details'
            WHEN d.is_active = 'Y' THEN if(d.region IS NULL, 'no_region', 'shown')
            WHEN d.is_active = 'N' THEN 'inactive'
            ELSE 'bad_flag' END AS reason,
       count(*) AS report_rows, count(DISTINCT t.branch_id) AS branches,
       sum(transactions)::BIGINT AS total_transactions, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM totals AS t
LEFT JOIN branch_operational_details AS d ON d.branch_id = t.branch_id
GROUP BY 1
