-- Branches overdue for an audit at the end of 2024, by the money moved since the last.
WITH booked AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, branch_id FROM bank_account) USING (account_id)
    WHERE branch_id IS NOT NULL
),
audits AS (
    SELECT branch_id,
           max(last_audit_date) FILTER (last_audit_date <= DATE '2024-12-31') AS audited_on
    FROM branch_operational_details
    WHERE branch_id IS NOT NULL AND is_active = 'Y'
    GROUP BY branch_id
),
exposure AS (
    SELECT a.branch_id, audited_on AS last_audit_date,
           (DATE '2024-12-31' - audited_on)::INTEGER AS days_since_audit,
           count(transaction_id) AS unaudited_transactions,
           coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS unaudited_turnover
    FROM audits a
    LEFT JOIN booked b
           ON b.branch_id = a.branch_id
          AND transaction_date > coalesce(audited_on, DATE '-infinity')
          AND transaction_date <= DATE '2024-12-31'
    WHERE audited_on IS NULL OR DATE '2024-12-31' - audited_on > 365
    GROUP BY a.branch_id, audited_on
)
SELECT *, (row_number() OVER (ORDER BY unaudited_turnover DESC, branch_id))::INTEGER AS priority
FROM exposure
