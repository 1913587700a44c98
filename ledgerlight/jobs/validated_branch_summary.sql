-- The summary over distinct transactions and undisputed master data.
WITH ledger AS (
    SELECT DISTINCT * FROM bank_transaction
),
accounts AS (
    SELECT account_id, min(branch_id) AS branch_id
    FROM bank_account
    GROUP BY account_id
    HAVING count(DISTINCT branch_id) = 1
),
branches AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_branch)
    QUALIFY count(*) OVER (PARTITION BY branch_id) = 1
),
details AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM branch_operational_details)
    QUALIFY count(*) OVER (PARTITION BY branch_id) = 1
),
totals AS (
    SELECT branch_id, branch_name,
           count(*) AS total_transactions, sum(amount)::DOUBLE AS total_amount
    FROM ledger
    JOIN accounts USING (account_id)
    JOIN branches USING (branch_id)
    GROUP BY branch_id, branch_name
)
SELECT branch_id, branch_name, total_transactions, total_amount,
       CASE WHEN is_active = 'Y' THEN region END AS region,
       CASE WHEN is_active = 'Y' THEN last_audit_date END AS last_audit_date
FROM totals
LEFT JOIN details USING (branch_id)
