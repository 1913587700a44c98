-- Months with over five times the customer's mean turnover of the six months before.
WITH held AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, customer_id FROM bank_account) USING (account_id)
    WHERE customer_id IS NOT NULL
),
monthly AS (
    SELECT customer_id, date_trunc('month', posted_at)::DATE AS month_start,
           sum(abs(amount))::DECIMAL(28, 2) AS turnover
    FROM held
    WHERE amount IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT m.*, min(past.month_start) AS first_month,
           sum(if(past.month_start + INTERVAL 6 MONTH >= m.month_start, past.turnover, 0))
               AS moved_before
    FROM monthly m
    JOIN monthly past ON past.customer_id = m.customer_id AND past.month_start < m.month_start
    GROUP BY ALL
)
SELECT customer_id, month_start, turnover, moved_before::DOUBLE / 6 AS baseline,
       turnover::DOUBLE / nullif(baseline, 0) AS ratio
FROM judged
WHERE first_month + INTERVAL 6 MONTH <= month_start
  AND turnover >= 10000
  AND turnover * 6 > moved_before * 5
