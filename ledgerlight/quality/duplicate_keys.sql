-- The keys in more than one row, and how many of those rows differ.
WITH variants (source_table, key_value, copies) AS (
    SELECT 'bank_customer', customer_id, copies
    FROM (SELECT *, count(*) AS copies FROM bank_customer GROUP BY ALL)
    UNION ALL
    SELECT 'bank_account', account_id, copies
    FROM (SELECT *, count(*) AS copies FROM bank_account GROUP BY ALL)
    UNION ALL
    SELECT 'bank_transaction', transaction_id, copies
    FROM (SELECT *, count(*) AS copies FROM bank_transaction GROUP BY ALL)
    UNION ALL
    SELECT 'bank_branch', branch_id, copies
    FROM (SELECT *, count(*) AS copies FROM bank_branch GROUP BY ALL)
    UNION ALL
    SELECT 'branch_operational_details', branch_id, copies
    FROM (SELECT *, count(*) AS copies FROM branch_operational_details GROUP BY ALL)
)
SELECT source_table, key_value, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
FROM variants
WHERE key_value IS NOT NULL
GROUP BY source_table, key_value
HAVING sum(copies) > 1
