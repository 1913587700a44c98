-- Monthly totals by the status and region in force at each posting.
WITH booked AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, branch_id FROM bank_account) USING (account_id)
    WHERE branch_id IS NOT NULL
),
instants AS (
    SELECT *
    FROM branch_detail_changes
    QUALIFY row_number() OVER (PARTITION BY branch_id, changed_at ORDER BY change_id DESC) = 1
),
placed AS (
    SELECT date_trunc('month', posted_at)::DATE AS month_start, amount, region AS region_then,
           CASE WHEN change_type IS NULL OR change_type = 'D' THEN 'no_details'
                WHEN is_active = 'Y' THEN 'active'
                ELSE 'inactive' END AS status
    FROM booked b
    ASOF LEFT JOIN instants i ON b.branch_id = i.branch_id AND b.posted_at >= i.changed_at
)
SELECT month_start, status, CASE WHEN status = 'active' THEN region_then END AS region,
       count(*) AS total_transactions, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM placed
GROUP BY ALL
