-- Control figures of the two published tables.
WITH aml AS (
    SELECT c.customer_id, c.name, a.account_id,
           t.transaction_id, t.amount, t.transaction_type, t.transaction_date
    FROM bank_customer c
    JOIN bank_account a ON a.customer_id = c.customer_id
    JOIN bank_transaction t ON t.account_id = a.account_id
),
totals AS (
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
)
SELECT 'aml_customer_transactions' AS target_table, count(*) AS row_count,
       count(*) AS transactions, sum(amount)::DOUBLE AS total_amount,
       NULL::BIGINT AS rows_with_region
FROM aml
UNION ALL
SELECT 'branch_summary_report', count(*),
       coalesce(sum(total_transactions), 0)::BIGINT, sum(total_amount), count(region)
FROM summary
