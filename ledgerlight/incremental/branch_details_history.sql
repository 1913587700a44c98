-- Each version of a branch's details, with the period in which it held.
WITH instants AS (
    SELECT *
    FROM branch_detail_changes
    QUALIFY row_number() OVER (PARTITION BY branch_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT *
    FROM instants
    WINDOW earlier AS (PARTITION BY branch_id ORDER BY changed_at)
    QUALIFY change_type = 'D'
         OR lag(change_type, 1, 'D') OVER earlier = 'D'
         OR region IS DISTINCT FROM lag(region) OVER earlier
         OR manager_name IS DISTINCT FROM lag(manager_name) OVER earlier
         OR last_audit_date IS DISTINCT FROM lag(last_audit_date) OVER earlier
         OR is_active IS DISTINCT FROM lag(is_active) OVER earlier
)
SELECT branch_id, region, manager_name, last_audit_date, is_active, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY branch_id ORDER BY changed_at) AS valid_to
FROM turns
QUALIFY change_type <> 'D'
