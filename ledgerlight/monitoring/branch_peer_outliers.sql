-- Accounts with a cash turnover over three quartile distances above their branch's upper quartile.
WITH booked AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, branch_id FROM bank_account) USING (account_id)
    WHERE branch_id IS NOT NULL
),
turnovers AS (
    SELECT branch_id, account_id, sum(abs(amount))::DECIMAL(28, 2) AS cash_turnover
    FROM booked
    WHERE upper(trim(transaction_type, ' ')) = 'CASH' AND amount IS NOT NULL
    GROUP BY ALL
),
quartiles AS (
    SELECT branch_id, count(*) AS peers,
           list_sort(list(cash_turnover))[(count(*) + 3) // 4] AS lower_quartile,
           list_sort(list(cash_turnover))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM turnovers
    GROUP BY branch_id
)
SELECT branch_id, account_id, cash_turnover, lower_quartile, upper_quartile, peers
FROM turnovers
JOIN quartiles USING (branch_id)
WHERE cash_turnover > upper_quartile + 3 * (upper_quartile - lower_quartile)
