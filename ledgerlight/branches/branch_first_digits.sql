WITH booked AS (
    SELECT DISTINCT branch_id, transaction_id,
           CASE WHEN abs(amount) >= 10 THEN left(abs(amount)::VARCHAR, 1)::INTEGER END AS first_digit
    FROM bank_transaction
    JOIN bank_account USING (account_id)
    WHERE branch_id IS NOT NULL AND amount IS NOT NULL
), shares AS (
    SELECT branch_id, digit, count(first_digit) AS transactions,
           count(*) - transactions AS left_out,
           count(*) FILTER (first_digit = digit) / nullif(transactions, 0)
               - log10(1 + 1 / digit) AS excess
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM booked)
    GROUP BY branch_id, digit
)
SELECT branch_id, transactions, left_out, avg(abs(excess)) AS mean_deviation,
       arg_max(digit, excess)::INTEGER AS excess_digit, max(excess) AS excess_share
FROM shares
GROUP BY branch_id, transactions, left_out
