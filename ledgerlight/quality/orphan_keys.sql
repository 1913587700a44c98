-- The child rows without a parent, counted per join and key.
WITH orphans (edge, key_value) AS (
    SELECT 'transaction_account', account_id
    FROM bank_transaction ANTI JOIN bank_account USING (account_id)
    UNION ALL
    SELECT 'account_customer', customer_id
    FROM bank_account ANTI JOIN bank_customer USING (customer_id)
    UNION ALL
    SELECT 'account_branch', branch_id
    FROM bank_account ANTI JOIN bank_branch USING (branch_id)
    UNION ALL
    SELECT 'branch_details', branch_id
    FROM bank_branch ANTI JOIN branch_operational_details USING (branch_id)
)
SELECT edge, key_value, count(*) AS orphan_rows
FROM orphans
GROUP BY edge, key_value
