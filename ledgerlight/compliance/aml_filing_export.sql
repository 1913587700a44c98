-- The figures of each 20,000 consecutive rows of the AML report, in the order of filing.
WITH records AS (
    SELECT customer_id, name, transaction_id, amount,
           row_number() OVER (ORDER BY customer_id, transaction_id, name NULLS FIRST) - 1 AS place
    FROM bank_customer
    JOIN bank_account USING (customer_id)
    JOIN bank_transaction USING (account_id)
)
SELECT (place // 20000 + 1)::INTEGER AS file_no, count(*) AS row_count,
       arg_min(customer_id, place) AS first_customer_id,
       arg_min(transaction_id, place) AS first_transaction_id,
       arg_max(customer_id, place) AS last_customer_id,
       arg_max(transaction_id, place) AS last_transaction_id,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       count(*) - count(name) AS null_names,
       coalesce(sum(length(name)), 0)::BIGINT AS name_characters
FROM records
GROUP BY file_no
