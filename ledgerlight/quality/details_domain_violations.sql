-- The details rows that break a declared rule.
WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN branch_id IS NULL THEN 'null_branch_id' END,
        CASE WHEN length(region) > 50 THEN 'long_region' END,
        CASE WHEN length(manager_name) > 100 THEN 'long_manager_name' END,
        CASE WHEN is_active IS NULL OR is_active NOT IN ('Y', 'N') THEN 'bad_is_active' END
    ) AS violations
    FROM branch_operational_details
)
SELECT * FROM checked WHERE violations <> ''
