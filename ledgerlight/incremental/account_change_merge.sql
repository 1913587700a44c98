-- The account table after each holding's latest change.
WITH deciding AS (
    SELECT *
    FROM account_changes
    QUALIFY row_number() OVER (
        PARTITION BY account_id, customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT account_id, customer_id, branch_id, NULL::BIGINT AS change_id
FROM bank_account
ANTI JOIN deciding USING (account_id, customer_id)
UNION ALL
SELECT account_id, customer_id, branch_id, change_id
FROM deciding
WHERE change_type <> 'D'
