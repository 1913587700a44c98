-- Totals and accounts used per branch, per region and for the bank.
WITH booked AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, branch_id FROM bank_account) USING (account_id)
    WHERE branch_id IS NOT NULL
),
regions AS (
    SELECT branch_id, min(region) AS region
    FROM branch_operational_details
    WHERE is_active = 'Y'
    GROUP BY branch_id
),
placed AS (
    SELECT * FROM booked LEFT JOIN regions USING (branch_id)
),
levels AS (
    SELECT 'branch' AS level_name, region, branch_id, account_id, amount FROM placed
    UNION ALL
    SELECT 'region', region, NULL, account_id, amount FROM placed
    UNION ALL
    SELECT 'bank', NULL, NULL, account_id, amount FROM placed
)
SELECT level_name, region, branch_id, count(*) AS total_transactions,
       sum(amount)::DECIMAL(28, 2) AS total_amount, count(DISTINCT account_id) AS accounts
FROM levels
GROUP BY ALL
