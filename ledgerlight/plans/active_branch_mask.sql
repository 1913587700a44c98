-- The details, with region and audit date for active branches only.
SELECT branch_id,
       CASE WHEN is_active = 'Y' THEN region END AS region,
       manager_name,
       CASE WHEN is_active = 'Y' THEN last_audit_date END AS last_audit_date,
       is_active
FROM branch_operational_details
