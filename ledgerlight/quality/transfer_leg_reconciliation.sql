-- Transfers with different numbers of debit and credit legs.
WITH ledger AS (
    SELECT DISTINCT * FROM bank_transaction
),
transfers AS (
    SELECT if(l.amount < 0, account_id, counterparty_account_id) AS payer_account_id,
           if(l.amount < 0, counterparty_account_id, account_id) AS payee_account_id,
           transaction_date, abs(l.amount) AS amount,
           count(*) FILTER (l.amount < 0) AS debit_legs,
           count(*) FILTER (l.amount > 0) AS credit_legs
    FROM ledger l
    WHERE account_id IS NOT NULL AND counterparty_account_id IS NOT NULL AND l.amount <> 0
    GROUP BY ALL
)
SELECT *, (amount::DECIMAL(28, 2) * (credit_legs - debit_legs))::DECIMAL(28, 2) AS open_amount
FROM transfers
WHERE debit_legs <> credit_legs
