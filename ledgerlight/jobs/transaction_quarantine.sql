-- Each transaction with a fault, and how many of its copies are held back.
WITH entries AS (
    SELECT *, count(*) AS copies FROM bank_transaction GROUP BY ALL
),
checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN NOT EXISTS (FROM bank_account a WHERE a.account_id = e.account_id)
             THEN 'no_account' END,
        CASE WHEN amount IS NULL THEN 'no_amount' END,
        CASE WHEN coalesce(trim(transaction_type, ' '), '') = '' THEN 'no_type' END,
        CASE WHEN transaction_date IS NULL OR transaction_date > posted_at::DATE
             THEN 'bad_date' END,
        CASE WHEN copies > 1 THEN 'repeated' END
    ) AS reasons
    FROM entries e
)
SELECT transaction_id, account_id, amount, reasons,
       copies - (reasons = 'repeated')::BIGINT AS quarantined_rows
FROM checked
WHERE reasons <> ''
