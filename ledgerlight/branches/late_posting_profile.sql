-- Per branch, the days from a transaction's business day to its posting.
WITH booked AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM bank_transaction)
    JOIN (SELECT DISTINCT account_id, branch_id FROM bank_account) USING (account_id)
    WHERE branch_id IS NOT NULL
)
SELECT branch_id, count(*) AS transactions,
       count(*) FILTER (lag_days IS NULL) AS undated,
       count(*) FILTER (lag_days < 0) AS dated_ahead,
       count(*) FILTER (lag_days > 0) AS late,
       count(*) FILTER (date_trunc('month', posted_at) > date_trunc('month', transaction_date))
           AS after_month_end,
       list_sort(list(lag_days))[(99 * count(lag_days) + 99) // 100] AS p99_lag_days,
       max(lag_days) AS max_lag_days
FROM (SELECT *, (posted_at::DATE - transaction_date)::INTEGER AS lag_days FROM booked)
GROUP BY branch_id
