-- Each branch of the stored and the new report, compared by the sets of values in its columns.
WITH totals AS (
    SELECT branch_id, branch_name,
           count(*) AS total_transactions, sum(amount)::DOUBLE AS total_amount
    FROM bank_transaction
    JOIN bank_account USING (account_id)
    JOIN bank_branch USING (branch_id)
    GROUP BY branch_id, branch_name
),
summary AS (
    SELECT branch_id, branch_name, total_transactions, total_amount,
           CASE WHEN is_active = 'Y' THEN region END AS region,
           CASE WHEN is_active = 'Y' THEN last_audit_date END AS last_audit_date
    FROM totals
    LEFT JOIN branch_operational_details USING (branch_id)
),
value_sets AS (
    SELECT side, branch_id, count(*) AS report_rows,
           list_sort(list(DISTINCT branch_name)) AS branch_name,
           list_sort(list(DISTINCT total_transactions)) AS total_transactions,
           list_sort(list(DISTINCT round(total_amount, 2))) AS total_amount,
           list_sort(list(DISTINCT region)) AS region,
           list_sort(list(DISTINCT last_audit_date)) AS last_audit_date
    FROM (SELECT 'old' AS side, * FROM stored_branch_report UNION ALL SELECT 'new', * FROM summary)
    GROUP BY side, branch_id
),
compared AS (
    SELECT branch_id,
           coalesce(o.report_rows, 0) AS old_rows,
           coalesce(n.report_rows, 0) AS new_rows,
           concat_ws(',',
               if(o.branch_name <> n.branch_name, 'branch_name', NULL),
               if(o.total_transactions <> n.total_transactions, 'total_transactions', NULL),
               if(o.total_amount <> n.total_amount, 'total_amount', NULL),
               if(o.region <> n.region, 'region', NULL),
               if(o.last_audit_date <> n.last_audit_date, 'last_audit_date', NULL)
           ) AS differing
    FROM (FROM value_sets WHERE side = 'old') o
    FULL JOIN (FROM value_sets WHERE side = 'new') n USING (branch_id)
)
SELECT branch_id,
       CASE WHEN old_rows = 0 THEN 'added'
            WHEN new_rows = 0 THEN 'removed'
            WHEN differing <> '' OR old_rows <> new_rows THEN 'changed'
            ELSE 'unchanged' END AS status,
       CASE WHEN old_rows > 0 AND new_rows > 0 THEN differing END AS changed_columns,
       old_rows, new_rows
FROM compared
