WITH latest AS (
    SELECT *
    FROM branch_detail_changes
    WHERE changed_at < TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY changed_at DESC, change_id DESC) = 1
), compared AS (
    SELECT coalesce(d.branch_id, c.branch_id) AS branch_id, c.change_id,
           count(d.branch_id) AS details_rows,
           concat_ws(',',
               if(bool_or(d.region IS DISTINCT FROM c.region), 'region', NULL),
               if(bool_or(d.manager_name IS DISTINCT FROM c.manager_name), 'manager_name', NULL),
               if(bool_or(d.last_audit_date IS DISTINCT FROM c.last_audit_date),
                  'last_audit_date', NULL),
               if(bool_or(d.is_active IS DISTINCT FROM c.is_active), 'is_active', NULL)) AS names
    FROM (SELECT * FROM branch_operational_details WHERE branch_id IS NOT NULL) AS d
    FULL JOIN (SELECT * FROM latest WHERE change_type <> 'D') AS c ON c.branch_id = d.branch_id
    GROUP BY 1, 2
)
SELECT branch_id,
       CASE WHEN details_rows = 0 THEN 'not_extracted'
            WHEN change_id IS NULL THEN 'not_in_log'
            ELSE 'differs' END AS finding,
       if(finding = 'differs', names, NULL) AS differing_columns, details_rows, change_id
FROM compared
WHERE details_rows = 0 OR change_id IS NULL OR names <> ''
