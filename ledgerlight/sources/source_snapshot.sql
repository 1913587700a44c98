-- Row counts and key statistics of the five source tables.
WITH names (source_table) AS (
    VALUES ('bank_customer'), ('bank_account'), ('bank_transaction'), ('bank_branch'),
           ('branch_operational_details')
),
ids (source_table, id, present) AS (
    SELECT 'bank_customer', customer_id, true FROM bank_customer
    UNION ALL
    SELECT 'bank_account', account_id, true FROM bank_account
    UNION ALL
    SELECT 'bank_transaction', transaction_id, true FROM bank_transaction
    UNION ALL
    SELECT 'bank_branch', branch_id, true FROM bank_branch
    UNION ALL
    SELECT 'branch_operational_details', branch_id, true FROM branch_operational_details
)
SELECT source_table, count(present) AS row_count, count(present) - count(id) AS null_keys,
       count(DISTINCT id) AS distinct_keys, min(id) AS min_key, max(id) AS max_key
FROM names
LEFT JOIN ids USING (source_table)
GROUP BY source_table
