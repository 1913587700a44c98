-- Windows of 24 hours, starting every six, in which a customer deposits over 10000 in cash.
WITH held AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, customer_id FROM bank_account) USING (account_id)
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, time_bucket(INTERVAL 6 HOUR, posted_at) - to_hours(earlier) AS window_start,
       count(*) AS deposits, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM held)
WHERE upper(trim(transaction_type, ' ')) = 'CASH' AND amount > 0
GROUP BY customer_id, window_start
HAVING sum(amount) > 10000
