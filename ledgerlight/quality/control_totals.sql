-- The ledger's rows and amount, by how often the branch totals count them.
WITH matched AS (
    SELECT t.*,
           EXISTS (FROM bank_account a WHERE a.account_id = t.account_id) AS listed,
           (SELECT count(*)
            FROM bank_account a JOIN bank_branch USING (branch_id)
            WHERE a.account_id = t.account_id) AS matches
    FROM bank_transaction t
),
counted (bucket, times, amount) AS (
    SELECT 'source', 1, amount FROM matched
    UNION ALL
    SELECT 'no_account', 1, amount FROM matched WHERE NOT listed
    UNION ALL
    SELECT 'no_branch', 1, amount FROM matched WHERE listed AND matches = 0
    UNION ALL
    SELECT 'report', matches, amount FROM matched
    UNION ALL
    SELECT 'fan_out', matches - 1, amount FROM matched WHERE matches > 1
)
SELECT bucket, coalesce(sum(times), 0)::BIGINT AS row_count,
       coalesce(sum(amount::DECIMAL(28, 2) * times), 0)::DECIMAL(28, 2) AS total_amount
FROM (VALUES ('source'), ('no_account'), ('no_branch'), ('report'), ('fan_out')) buckets (bucket)
LEFT JOIN counted USING (bucket)
GROUP BY bucket
