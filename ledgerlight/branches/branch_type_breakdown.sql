-- Net amount per branch, business month and transaction type.
WITH booked AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, branch_id FROM bank_account) USING (account_id)
    WHERE branch_id IS NOT NULL
),
typed AS (
    SELECT *, coalesce(amount, 0) AS net, upper(trim(transaction_type, ' ')) AS code,
           CASE WHEN code IN ('CARD', 'CASH', 'TRANSFER', 'DIRECT_DEBIT', 'FEE', 'INTEREST')
                THEN code ELSE 'OTHER' END AS kind
    FROM booked
)
SELECT branch_id, date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) AS total_transactions,
       sum(if(kind = 'CARD', net, 0))::DECIMAL(28, 2) AS card_amount,
       sum(if(kind = 'CASH', net, 0))::DECIMAL(28, 2) AS cash_amount,
       sum(if(kind = 'TRANSFER', net, 0))::DECIMAL(28, 2) AS transfer_amount,
       sum(if(kind = 'DIRECT_DEBIT', net, 0))::DECIMAL(28, 2) AS direct_debit_amount,
       sum(if(kind = 'FEE', net, 0))::DECIMAL(28, 2) AS fee_amount,
       sum(if(kind = 'INTEREST', net, 0))::DECIMAL(28, 2) AS interest_amount,
       sum(if(kind = 'OTHER', net, 0))::DECIMAL(28, 2) AS other_amount
FROM typed
GROUP BY ALL
