-- Nulls, distinct values, blanks and greatest length of every source column.
WITH declared (source_table, column_name, is_text) AS (
    SELECT 'bank_customer', column_name, column_type = 'VARCHAR'
    FROM (DESCRIBE bank_customer)
    UNION ALL
    SELECT 'bank_account', column_name, column_type = 'VARCHAR'
    FROM (DESCRIBE bank_account)
    UNION ALL
    SELECT 'bank_transaction', column_name, column_type = 'VARCHAR'
    FROM (DESCRIBE bank_transaction)
    UNION ALL
    SELECT 'bank_branch', column_name, column_type = 'VARCHAR'
    FROM (DESCRIBE bank_branch)
    UNION ALL
    SELECT 'branch_operational_details', column_name, column_type = 'VARCHAR'
    FROM (DESCRIBE branch_operational_details)
),
cells (source_table, column_name, cell, present) AS (
    SELECT 'bank_customer', field, cell, true
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_customer)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_account', field, cell, true
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_account)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_transaction', field, cell, true
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_transaction)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_branch', field, cell, true
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_branch)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'branch_operational_details', field, cell, true
    FROM (SELECT COLUMNS(*)::VARCHAR FROM branch_operational_details)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
)
SELECT source_table, column_name,
       count(present) AS row_count,
       count(present) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length
FROM declared
LEFT JOIN cells USING (source_table, column_name)
GROUP BY source_table, column_name, is_text
