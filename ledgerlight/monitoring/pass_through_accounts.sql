-- Inflows of at least 10000 in a day, of which 90% to 110% leaves within two more days.
WITH ledger AS (
    SELECT DISTINCT * FROM bank_transaction
),
inflows AS (
    SELECT account_id, transaction_date, sum(amount)::DECIMAL(28, 2) AS inflow
    FROM ledger
    WHERE amount > 0
    GROUP BY ALL
)
SELECT i.*, sum(-amount)::DECIMAL(28, 2) AS outflow, count(*) AS debits
FROM inflows i
JOIN ledger l
  ON l.account_id = i.account_id
 AND l.transaction_date BETWEEN i.transaction_date AND i.transaction_date + 2
WHERE amount < 0 AND inflow >= 10000
GROUP BY i.account_id, i.transaction_date, inflow
HAVING outflow * 10 BETWEEN inflow * 9 AND inflow * 11
