-- Accounts that move at least 5000 in the 30 days after 180 or more idle ones.
WITH ledger AS (
    SELECT DISTINCT * FROM bank_transaction
),
activity AS (
    SELECT account_id, amount, posted_at::DATE AS posted_on
    FROM ledger
    WHERE coalesce(upper(trim(transaction_type, ' ')), '') NOT IN ('FEE', 'INTEREST')
),
wakings AS (
    SELECT account_id, posted_on AS wake_date,
           lag(posted_on) OVER (PARTITION BY account_id ORDER BY posted_on) AS previous_date
    FROM (SELECT DISTINCT account_id, posted_on FROM activity)
    QUALIFY wake_date - previous_date >= 180
)
SELECT w.*, (wake_date - previous_date)::INTEGER AS idle_days, count(*) AS transactions,
       sum(abs(amount))::DECIMAL(28, 2) AS turnover
FROM wakings w
JOIN activity a ON a.account_id = w.account_id AND posted_on BETWEEN wake_date AND wake_date + 29
GROUP BY w.account_id, wake_date, previous_date
HAVING turnover >= 5000
