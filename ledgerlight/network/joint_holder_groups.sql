-- Customers grouped by chains of shared accounts.
WITH RECURSIVE holders AS (
    SELECT DISTINCT account_id, customer_id FROM bank_account WHERE customer_id IS NOT NULL
),
reach (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM holders
    UNION
    SELECT reach.customer_id, partner.customer_id
    FROM reach
    JOIN holders own ON own.customer_id = reach.other_id
    JOIN holders partner ON partner.account_id = own.account_id
),
members AS (
    SELECT customer_id, min(other_id) AS group_id FROM reach GROUP BY customer_id
),
sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_customers,
           count(DISTINCT account_id) AS group_accounts
    FROM members
    JOIN holders USING (customer_id)
    GROUP BY group_id
)
SELECT customer_id, group_id, group_customers, group_accounts
FROM members
JOIN sizes USING (group_id)
