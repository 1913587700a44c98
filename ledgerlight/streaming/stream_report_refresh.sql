-- The stored report under each branch's latest change; as first stored after a delete.
WITH deciding AS (
    SELECT *
    FROM branch_detail_changes
    QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT branch_id, branch_name, total_transactions, total_amount,
       CASE WHEN change_id IS NULL OR change_type = 'D' THEN s.region
            WHEN is_active = 'Y' THEN d.region END AS region,
       CASE WHEN change_id IS NULL OR change_type = 'D' THEN s.last_audit_date
            WHEN is_active = 'Y' THEN d.last_audit_date END AS last_audit_date,
       change_id
FROM stored_branch_report s
LEFT JOIN deciding d USING (branch_id)
