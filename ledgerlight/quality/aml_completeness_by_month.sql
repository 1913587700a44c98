-- Per business month, the ledger rows that do and don't reach the AML report.
WITH matched AS (
    SELECT t.*,
           EXISTS (FROM bank_account a WHERE a.account_id = t.account_id) AS listed,
           (SELECT count(*)
            FROM bank_account a JOIN bank_customer USING (customer_id)
            WHERE a.account_id = t.account_id) AS matches
    FROM bank_transaction t
)
SELECT date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) AS source_rows,
       count(*) FILTER (NOT listed) AS no_account_rows,
       count(*) FILTER (listed AND matches = 0) AS no_customer_rows,
       count(*) FILTER (matches > 0) AS covered_rows,
       sum(matches)::BIGINT AS report_rows,
       coalesce(sum(abs(amount)) FILTER (matches = 0), 0)::DECIMAL(28, 2) AS missing_amount
FROM matched
GROUP BY month_start
