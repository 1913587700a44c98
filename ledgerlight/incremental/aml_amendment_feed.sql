-- The AML report after the account changes, minus the report before them.
WITH deciding AS (
    SELECT *
    FROM account_changes
    QUALIFY row_number() OVER (
        PARTITION BY account_id, customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
merged AS (
    SELECT account_id, customer_id, branch_id, NULL::BIGINT AS change_id
    FROM bank_account
    ANTI JOIN deciding USING (account_id, customer_id)
    UNION ALL
    SELECT account_id, customer_id, branch_id, change_id
    FROM deciding
    WHERE change_type <> 'D'
),
earlier AS (
    SELECT c.customer_id, c.name, a.account_id,
           t.transaction_id, t.amount, t.transaction_type, t.transaction_date, -1 AS copies
    FROM bank_customer c
    JOIN bank_account a ON a.customer_id = c.customer_id
    JOIN bank_transaction t ON t.account_id = a.account_id
),
later AS (
    SELECT c.customer_id, c.name, a.account_id,
           t.transaction_id, t.amount, t.transaction_type, t.transaction_date, 1 AS copies
    FROM bank_customer c
    JOIN merged a ON a.customer_id = c.customer_id
    JOIN bank_transaction t ON t.account_id = a.account_id
)
SELECT * EXCLUDE (copies), sum(copies)::BIGINT AS row_delta
FROM (FROM earlier UNION ALL FROM later)
GROUP BY ALL
HAVING sum(copies) <> 0
