-- The accounts with different numbers of rows behind the two reports.
WITH aml AS (
    SELECT account_id, count(*) AS entries, sum(amount) AS amount
    FROM bank_transaction
    JOIN bank_account USING (account_id)
    JOIN bank_customer USING (customer_id)
    GROUP BY account_id
),
branch AS (
    SELECT account_id, count(*) AS entries, sum(amount) AS amount
    FROM bank_transaction
    JOIN bank_account USING (account_id)
    JOIN bank_branch USING (branch_id)
    GROUP BY account_id
)
SELECT account_id,
       coalesce(aml.entries, 0) AS aml_rows,
       coalesce(branch.entries, 0) AS branch_rows,
       coalesce(aml.amount, 0)::DECIMAL(28, 2) AS aml_amount,
       coalesce(branch.amount, 0)::DECIMAL(28, 2) AS branch_amount
FROM aml
FULL JOIN branch USING (account_id)
WHERE aml.entries IS DISTINCT FROM branch.entries
